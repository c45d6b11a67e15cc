-- Per active site, agency sums over all vendors divided by the 366 days of the range,
-- truncated toward zero.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid,
           SUM(COALESCE(authorized, 0)) // 366 AS agency_auth,
           SUM(COALESCE(available, 0)) // 366 AS agency_avl,
           SUM(COALESCE(deficiency, 0)) // 366 AS agency_def
    FROM (SELECT DISTINCT * FROM dsragencysecstaff WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.agency_auth, 0) AS BIGINT) AS agency_auth,
       CAST(COALESCE(p.agency_avl, 0) AS BIGINT) AS agency_avl,
       CAST(COALESCE(p.agency_def, 0) AS BIGINT) AS agency_def
FROM active a
LEFT JOIN p ON p.siid = a.siid
