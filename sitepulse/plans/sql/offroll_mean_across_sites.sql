-- Per calendar month, the plain mean over active sites of each site's monthly off-roll
-- figure (available over distinct report days, truncated, less non-guard vendors), and
-- how many sites have one.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsragencysecstaff
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND dsrparamsname IS NOT NULL
      AND dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
      AND available <> 0
),
per_site AS (
    SELECT k.siid, year(k.dsrdate) AS y, month(k.dsrdate) AS m,
           SUM(COALESCE(k.available, 0)) // COUNT(DISTINCT k.dsrdate) AS available
    FROM kept k
    JOIN site s ON s.siid = k.siid AND s.sistatus = 'ACTIVE'
    GROUP BY 1, 2, 3
)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month,
       AVG(CAST(available AS DOUBLE)) AS available_mean,
       CAST(COUNT(*) AS BIGINT) AS sites
FROM per_site
GROUP BY y, m
