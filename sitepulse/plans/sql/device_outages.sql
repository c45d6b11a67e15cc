-- Outages per active site and device type: down days are numbered by the working days before them,
-- so those with equal numbers have no working day between them.
WITH days AS (
    SELECT siid, dsrparamsname, dsrdate, SUM(working) AS working, SUM(COALESCE(available, 0)) AS available
    FROM (SELECT DISTINCT * FROM dsrsecauto)
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND working IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE working > 0) OVER (PARTITION BY siid, dsrparamsname ORDER BY dsrdate) AS ups
    FROM days
),
outages AS (
    SELECT siid, dsrparamsname, ups, MIN(dsrdate) AS first_day, MAX(dsrdate) AS last_day,
           COUNT(*) AS down_days, MAX(available) AS devices
    FROM numbered
    WHERE working = 0 AND available > 0
    GROUP BY ALL
)
SELECT o.siid, s.siname, o.dsrparamsname, o.first_day, o.last_day,
       CAST(o.down_days AS BIGINT) AS down_days,
       CAST(o.devices AS BIGINT) AS devices,
       (SELECT MIN(d.dsrdate) FROM days d
        WHERE d.siid = o.siid AND d.dsrparamsname IS NOT DISTINCT FROM o.dsrparamsname
          AND d.working > 0 AND d.dsrdate > o.last_day) AS restored_on
FROM outages o
JOIN site s ON s.siid = o.siid AND s.sistatus = 'ACTIVE'
