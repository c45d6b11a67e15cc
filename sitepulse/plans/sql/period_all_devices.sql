-- Per active site, all security devices per calendar day of the 366-day range,
-- truncated.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid,
           SUM(COALESCE(available, 0)) // 366 AS sec_auto_total_available,
           SUM(COALESCE(working, 0)) // 366 AS sec_auto_total_working,
           SUM(COALESCE(notworking, 0)) // 366 AS sec_auto_total_notworking
    FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.sec_auto_total_available, 0) AS BIGINT) AS sec_auto_total_available,
       CAST(COALESCE(p.sec_auto_total_working, 0) AS BIGINT) AS sec_auto_total_working,
       CAST(COALESCE(p.sec_auto_total_notworking, 0) AS BIGINT) AS sec_auto_total_notworking
FROM active a
LEFT JOIN p ON p.siid = a.siid
