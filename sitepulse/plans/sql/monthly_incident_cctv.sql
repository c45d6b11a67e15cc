-- Period incident counts and cameras per highlights form for every active site over
-- April 2023 - March 2024 as one period labelled APR 2023, Q1; cctv is the truncated
-- mean of cleaned cctv over the site's forms, 0 when not above 0 or without forms.
WITH org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
inc AS (
    SELECT siid,
           COUNT(*) FILTER (WHERE reporttypeid = 1) AS incidentinformation,
           COUNT(*) FILTER (WHERE reporttypeid = 2) AS incidentreportable,
           COUNT(*) FILTER (WHERE statusid = 1) AS incidentopen,
           COUNT(*) FILTER (WHERE statusid = 2) AS incidentclose
    FROM incidents
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00'
      AND reporttypeid IN (1, 2) AND statusid IN (1, 2)
    GROUP BY siid
),
per_form AS (
    SELECT siid, SUM(CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END) // COUNT(*) AS cctv
    FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT CAST(row_number() OVER (ORDER BY o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       CAST(2023 AS INT) AS year,
       CAST(4 AS INT) AS month,
       'Q1' AS quarter,
       'APR' AS monthname,
       CAST(COALESCE(i.incidentinformation, 0) AS BIGINT) AS incidentinformation,
       CAST(COALESCE(i.incidentreportable, 0) AS BIGINT) AS incidentreportable,
       CAST(COALESCE(i.incidentopen, 0) AS BIGINT) AS incidentopen,
       CAST(COALESCE(i.incidentclose, 0) AS BIGINT) AS incidentclose,
       CAST(CASE WHEN f.cctv > 0 THEN f.cctv ELSE 0 END AS BIGINT) AS cctv
FROM org o
LEFT JOIN inc i ON i.siid = o.siid
LEFT JOIN per_form f ON f.siid = o.siid
