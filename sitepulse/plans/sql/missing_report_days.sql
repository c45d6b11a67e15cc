-- Reporting days per active site and month; a gap is a run of missing days, which share
-- the difference between their day and their number.
WITH calendar AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2023-04-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
),
reported AS (
    SELECT siid, dsrdate, bool_or(COALESCE(dsrstatus = 'COMPLETED', FALSE)) AS completed
    FROM dsrstatus
    GROUP BY siid, dsrdate
),
days AS (
    SELECT s.siid, s.siname, c.day, date_trunc('month', c.day) AS m, r.siid IS NOT NULL AS reported,
           COALESCE(r.completed, FALSE) AS completed
    FROM site s
    CROSS JOIN calendar c
    LEFT JOIN reported r ON r.siid = s.siid AND r.dsrdate = c.day
    WHERE s.sistatus = 'ACTIVE'
),
gaps AS (
    SELECT siid, m, MAX(n) AS longest
    FROM (SELECT siid, m, run, COUNT(*) AS n
          FROM (SELECT siid, m, day(day) - row_number() OVER (PARTITION BY siid, m ORDER BY day) AS run
                FROM days WHERE NOT reported)
          GROUP BY siid, m, run)
    GROUP BY siid, m
)
SELECT d.siid, d.siname,
       CAST(year(d.m) AS INT) AS year,
       CAST(month(d.m) AS INT) AS month,
       CAST(COUNT(*) AS BIGINT) AS calendar_days,
       CAST(COUNT(*) FILTER (WHERE reported) AS BIGINT) AS reported_days,
       CAST(COUNT(*) FILTER (WHERE completed) AS BIGINT) AS completed_days,
       CAST(COUNT(*) FILTER (WHERE NOT reported) AS BIGINT) AS missing_days,
       CAST(COALESCE(MAX(g.longest), 0) AS BIGINT) AS longest_gap,
       CAST((20000 * COUNT(*) FILTER (WHERE reported) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18, 2)) / 100 AS reported_percent
FROM days d
LEFT JOIN gaps g ON g.siid = d.siid AND g.m = d.m
GROUP BY d.siid, d.siname, d.m
