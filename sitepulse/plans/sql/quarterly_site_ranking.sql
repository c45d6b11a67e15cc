-- Device health and guard strength per active site and fiscal quarter; a site's place is one more
-- than the number of sites of its vertical with a higher percentage.
WITH devices AS (
    SELECT siid, 1 + (month(dsrdate) + 8) % 12 // 3 AS quarter, SUM(COALESCE(working, 0)) AS n, SUM(COALESCE(available, 0)) AS d
    FROM (SELECT DISTINCT * FROM dsrsecauto)
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
guards AS (
    SELECT siid, 1 + (month(dsrdate) + 8) % 12 // 3 AS quarter, SUM(COALESCE(available, 0)) AS n, SUM(COALESCE(authorized, 0)) AS d
    FROM (SELECT DISTINCT * FROM dsragencysecstaff)
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
    GROUP BY ALL
),
rated AS (
    SELECT s.siid, s.siname, s.vid, q.quarter,
           CAST((20000 * d.n + d.d) // (2 * NULLIF(d.d, 0)) AS DECIMAL(18, 2)) / 100 AS device_percent,
           CAST((20000 * g.n + g.d) // (2 * NULLIF(g.d, 0)) AS DECIMAL(18, 2)) / 100 AS guard_percent
    FROM site s
    CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS quarter) q
    LEFT JOIN devices d ON d.siid = s.siid AND d.quarter = q.quarter
    LEFT JOIN guards g ON g.siid = s.siid AND g.quarter = q.quarter
    WHERE s.sistatus = 'ACTIVE'
)
SELECT r.siid, r.siname, r.vid, CAST(r.quarter AS INT) AS quarter,
       r.device_percent, r.device_percent - p.device_percent AS device_change,
       CASE WHEN r.device_percent IS NOT NULL THEN
           RANK() OVER (PARTITION BY r.quarter, r.vid ORDER BY r.device_percent DESC NULLS LAST)
       END AS device_place,
       r.guard_percent, r.guard_percent - p.guard_percent AS guard_change,
       CASE WHEN r.guard_percent IS NOT NULL THEN
           RANK() OVER (PARTITION BY r.quarter, r.vid ORDER BY r.guard_percent DESC NULLS LAST)
       END AS guard_place
FROM rated r
LEFT JOIN rated p ON p.siid = r.siid AND p.quarter = r.quarter - 1
