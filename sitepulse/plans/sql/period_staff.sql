-- Per active site, own staff sums over all roles divided by the 366 days of the range,
-- truncated toward zero.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid,
           SUM(COALESCE(required, 0)) // 366 AS sec_staff_req,
           SUM(COALESCE(available, 0)) // 366 AS sec_staff_avl,
           SUM(COALESCE(gap, 0)) // 366 AS sec_staff_def
    FROM (SELECT DISTINCT * FROM dsrsecstaffonroll WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.sec_staff_req, 0) AS BIGINT) AS sec_staff_req,
       CAST(COALESCE(p.sec_staff_avl, 0) AS BIGINT) AS sec_staff_avl,
       CAST(COALESCE(p.sec_staff_def, 0) AS BIGINT) AS sec_staff_def
FROM active a
LEFT JOIN p ON p.siid = a.siid
