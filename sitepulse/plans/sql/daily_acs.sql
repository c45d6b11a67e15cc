-- Daily acs highlight: per active site and day, the cleaned acs of the highest-seq form
-- whose cleaned acs is not 0.
WITH forms AS (
    SELECT DISTINCT seq, siid, dsrdate, CASE WHEN trim(acs) IS NULL OR trim(acs) IN ('null', '') THEN 0 ELSE CAST(trim(acs) AS BIGINT) END AS acs
    FROM dsrkeyhighlights
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY siid, dsrdate ORDER BY seq DESC) AS rn
    FROM forms
    WHERE acs <> 0
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
)
SELECT CAST(row_number() OVER (ORDER BY r.dsrdate, o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       r.dsrdate AS date,
       CAST(month(r.dsrdate) AS INT) AS month,
       CAST(quarter(r.dsrdate) AS INT) AS quarter,
       upper(strftime(r.dsrdate, '%b')) AS monthname,
       CAST(year(r.dsrdate) AS INT) AS year,
       CAST(r.acs AS BIGINT) AS acs
FROM ranked r
JOIN org o ON o.siid = r.siid
WHERE r.rn = 1
