-- Of the second cctv load (September 2023 - March 2024), site-days the first load
-- (April - September 2023) already wrote are updates; the rest are inserts.
WITH forms AS (
    SELECT DISTINCT seq, siid, dsrdate, CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END AS cctv
    FROM dsrkeyhighlights
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
),
keys AS (
    SELECT DISTINCT f.siid, f.dsrdate
    FROM forms f
    JOIN site s ON s.siid = f.siid AND s.sistatus = 'ACTIVE'
    WHERE f.cctv <> 0
),
second_load AS (
    SELECT dsrdate <= DATE '2023-09-30' AS seen
    FROM keys
    WHERE dsrdate >= DATE '2023-09-01'
)
SELECT a.action, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM (VALUES ('insert'), ('update')) a(action)
LEFT JOIN (
    SELECT CASE WHEN seen THEN 'update' ELSE 'insert' END AS action, count(*) AS n
    FROM second_load
    GROUP BY 1
) c ON c.action = a.action
