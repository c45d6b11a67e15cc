-- Guards authorized and present per vendor and month; a vendor's place is one more than the
-- number of vendors with a higher fill rate.
WITH months AS (
    SELECT upper(trim(a.dsrparamsname, ' ')) AS vendor, CAST(date_trunc('month', a.dsrdate) AS DATE) AS m,
           COUNT(DISTINCT a.siid) AS sites,
           SUM(COALESCE(a.authorized, 0)) AS authorized,
           SUM(COALESCE(a.available, 0)) AS available
    FROM (SELECT DISTINCT * FROM dsragencysecstaff) a
    JOIN site s ON s.siid = a.siid AND s.sistatus = 'ACTIVE'
    WHERE a.dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
rated AS (
    SELECT *, CAST((20000 * available + authorized) // (2 * NULLIF(authorized, 0)) AS DECIMAL(18, 2)) / 100 AS fill_percent
    FROM months
    WHERE vendor NOT IN ('', 'FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
)
SELECT r.vendor, CAST(year(r.m) AS INT) AS year, CAST(month(r.m) AS INT) AS month,
       CAST(r.sites AS BIGINT) AS sites, CAST(r.authorized AS BIGINT) AS authorized, CAST(r.available AS BIGINT) AS available,
       r.fill_percent,
       CASE WHEN r.fill_percent IS NOT NULL THEN
           CAST(1 + (SELECT COUNT(*) FROM rated o WHERE o.m = r.m AND o.fill_percent > r.fill_percent) AS INT)
       END AS place
FROM rated r
