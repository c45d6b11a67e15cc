-- Yesterday's cctv highlight for a run at 2024-03-01T02:00Z: the local day in UTC+05:30
-- is 2024-03-01, so only 2024-02-29 is read.
WITH forms AS (
    SELECT DISTINCT seq, siid, dsrdate, CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END AS cctv
    FROM dsrkeyhighlights
    WHERE dsrdate = DATE '2024-02-29'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY siid, dsrdate ORDER BY seq DESC) AS rn
    FROM forms
    WHERE cctv <> 0
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
)
SELECT CAST(row_number() OVER (ORDER BY o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       r.dsrdate AS date,
       CAST(month(r.dsrdate) AS INT) AS month,
       CAST(quarter(r.dsrdate) AS INT) AS quarter,
       upper(strftime(r.dsrdate, '%b')) AS monthname,
       CAST(year(r.dsrdate) AS INT) AS year,
       CAST(r.cctv AS BIGINT) AS cctv
FROM ranked r
JOIN org o ON o.siid = r.siid
WHERE r.rn = 1
