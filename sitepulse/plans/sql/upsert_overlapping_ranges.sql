-- Two overlapping daily cctv loads into one table: April-September 2023, then
-- September 2023 - March 2024.  The second load updates September's site-days
-- (ids kept) and numbers the later ones after the first load's maximum id.
WITH forms AS (
    SELECT DISTINCT seq, siid, dsrdate, CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END AS cctv
    FROM dsrkeyhighlights
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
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
),
best AS (
    SELECT o.*, r.dsrdate, r.cctv
    FROM ranked r
    JOIN org o ON o.siid = r.siid
    WHERE r.rn = 1
),
first_load AS (
    SELECT *, row_number() OVER (ORDER BY dsrdate, siid) AS rowid
    FROM best
    WHERE dsrdate <= DATE '2023-09-30'
),
second_new AS (
    SELECT *, (SELECT COALESCE(max(rowid), 0) FROM first_load) + row_number() OVER (ORDER BY dsrdate, siid) AS rowid
    FROM best
    WHERE dsrdate >= DATE '2023-09-01'
      AND NOT EXISTS (SELECT 1 FROM first_load f WHERE f.siid = best.siid AND f.dsrdate = best.dsrdate)
),
final AS (
    SELECT * FROM first_load
    UNION ALL
    SELECT * FROM second_new
)
SELECT CAST(rowid AS BIGINT) AS rowid,
       vid, buid, siid, vname, buname, siname, vcode, bucode, sicode,
       dsrdate AS date,
       CAST(month(dsrdate) AS INT) AS month,
       CAST(quarter(dsrdate) AS INT) AS quarter,
       upper(strftime(dsrdate, '%b')) AS monthname,
       CAST(year(dsrdate) AS INT) AS year,
       CAST(cctv AS BIGINT) AS cctv
FROM final
