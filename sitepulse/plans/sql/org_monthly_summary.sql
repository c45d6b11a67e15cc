-- Monthly figures of all active sites, summed per business unit, per vertical and in total.
WITH months AS (
    SELECT CAST(d AS DATE) AS m
    FROM generate_series(DATE '2023-04-01', DATE '2024-03-01', INTERVAL 1 MONTH) t(d)
),
guards AS (
    SELECT siid, CAST(date_trunc('month', dsrdate) AS DATE) AS m,
           SUM(available) // COUNT(DISTINCT dsrdate) AS available,
           SUM(COALESCE(authorized, 0)) // COUNT(DISTINCT dsrdate) AS authorized
    FROM (SELECT DISTINCT * FROM dsragencysecstaff)
    WHERE available <> 0
      AND dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
    GROUP BY ALL
),
devices AS (
    SELECT siid, CAST(date_trunc('month', dsrdate) AS DATE) AS m,
           SUM(available) // COUNT(DISTINCT dsrdate) AS available,
           SUM(COALESCE(working, 0)) // COUNT(DISTINCT dsrdate) AS working
    FROM (SELECT DISTINCT * FROM dsrsecauto)
    WHERE available <> 0
    GROUP BY ALL
),
events AS (
    SELECT siid, CAST(date_trunc('month', occurdate) AS DATE) AS m, COUNT(*) AS n, COUNT(*) FILTER (WHERE statusid = 1) AS open
    FROM incidents
    WHERE reporttypeid IN (1, 2) AND statusid IN (1, 2)
    GROUP BY ALL
),
figures AS (
    SELECT mm.m, s.vid, s.buid,
           COALESCE(g.available, 0) AS guards_available, COALESCE(g.authorized, 0) AS guards_authorized,
           COALESCE(d.available, 0) AS devices_available, COALESCE(d.working, 0) AS devices_working,
           COALESCE(e.n, 0) AS incidents, COALESCE(e.open, 0) AS incidentopen
    FROM site s
    CROSS JOIN months mm
    LEFT JOIN guards g ON g.siid = s.siid AND g.m = mm.m
    LEFT JOIN devices d ON d.siid = s.siid AND d.m = mm.m
    LEFT JOIN events e ON e.siid = s.siid AND e.m = mm.m
    WHERE s.sistatus = 'ACTIVE'
),
levels AS (
    SELECT 'business' AS level, m, vid, buid, COUNT(*) AS sites, SUM(COLUMNS('guards_|devices_|incident')) FROM figures GROUP BY m, vid, buid
    UNION ALL
    SELECT 'vertical', m, vid, NULL, COUNT(*), SUM(COLUMNS('guards_|devices_|incident')) FROM figures GROUP BY m, vid
    UNION ALL
    SELECT 'total', m, NULL, NULL, COUNT(*), SUM(COLUMNS('guards_|devices_|incident')) FROM figures GROUP BY m
)
SELECT CAST(year(l.m) AS INT) AS year, CAST(month(l.m) AS INT) AS month, l.level, l.vid, l.buid, v.vname, b.buname,
       l.* EXCLUDE (level, m, vid, buid)
FROM levels l
LEFT JOIN vertical v ON v.vid = l.vid
LEFT JOIN business b ON b.buid = l.buid
