-- Guard vendors per site and month against the site's last month with guards: every vendor of either
-- month is listed once, with whether it serves now and whether it did before.
WITH serving AS (
    SELECT a.siid, upper(trim(a.dsrparamsname, ' ')) AS vendor, CAST(date_trunc('month', a.dsrdate) AS DATE) AS m
    FROM (SELECT DISTINCT * FROM dsragencysecstaff) a
    JOIN site s ON s.siid = a.siid AND s.sistatus = 'ACTIVE'
    WHERE a.dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
    GROUP BY ALL
    HAVING SUM(a.available) > 0
       AND vendor NOT IN ('', 'FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
),
months AS (
    SELECT siid, m, lag(m) OVER (PARTITION BY siid ORDER BY m) AS before
    FROM (SELECT DISTINCT siid, m FROM serving)
),
either AS (
    SELECT siid, m, before, vendor, MAX(now) AS now, MAX(was) AS was
    FROM (
        SELECT p.siid, p.m, p.before, v.vendor, 1 AS now, 0 AS was FROM months p JOIN serving v ON v.siid = p.siid AND v.m = p.m
        UNION ALL
        SELECT p.siid, p.m, p.before, v.vendor, 0, 1 FROM months p JOIN serving v ON v.siid = p.siid AND v.m = p.before
    )
    GROUP BY ALL
),
counted AS (
    SELECT siid, m, before,
           SUM(now) AS vendors, COUNT(*) FILTER (was = 0) AS started, COUNT(*) FILTER (now = 0) AS stopped,
           COALESCE(string_agg(vendor, ', ' ORDER BY vendor) FILTER (was = 0), '') AS started_vendors,
           COALESCE(string_agg(vendor, ', ' ORDER BY vendor) FILTER (now = 0), '') AS stopped_vendors
    FROM either
    GROUP BY ALL
)
SELECT c.siid, s.siname, CAST(year(c.m) AS INT) AS year, CAST(month(c.m) AS INT) AS month, CAST(c.vendors AS BIGINT) AS vendors,
       CASE WHEN before IS NOT NULL THEN started END AS started,
       CASE WHEN before IS NOT NULL THEN stopped END AS stopped,
       CASE WHEN before IS NOT NULL THEN least(started, stopped) END AS replaced,
       CASE WHEN before IS NOT NULL THEN started_vendors END AS started_vendors,
       CASE WHEN before IS NOT NULL THEN stopped_vendors END AS stopped_vendors
FROM counted c
JOIN site s ON s.siid = c.siid
