-- Contracted staff per site and day over all vendors (every site id): sums, distinct
-- vendors and 100 * available / authorized rounded half up, NULL when nothing is
-- authorized.
WITH g AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(authorized, 0)) AS agency_auth,
           SUM(COALESCE(available, 0)) AS agency_avl,
           SUM(COALESCE(deficiency, 0)) AS agency_def,
           COUNT(DISTINCT dsrparamsname) AS agency_count
    FROM (SELECT DISTINCT * FROM dsragencysecstaff WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid, dsrdate
)
SELECT siid, dsrdate AS date,
       CAST(agency_auth AS BIGINT) AS agency_auth,
       CAST(agency_avl AS BIGINT) AS agency_avl,
       CAST(agency_def AS BIGINT) AS agency_def,
       CAST(agency_count AS BIGINT) AS agency_count,
       CASE WHEN agency_auth = 0 THEN NULL
            ELSE CAST(round(100 * CAST(agency_avl AS DOUBLE) / agency_auth) AS DECIMAL(10, 0)) END AS agency_avl_avg
FROM g
