-- Every active site on every day, with the state of its guards and cameras and its incidents.
WITH guards AS (
    SELECT siid, dsrdate, CASE WHEN SUM(COALESCE(deficiency, 0)) > 0 THEN 'short' ELSE 'full' END AS guards
    FROM (SELECT DISTINCT * FROM dsragencysecstaff)
    WHERE dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF')
    GROUP BY ALL
),
cameras AS (
    SELECT siid, dsrdate, CASE WHEN SUM(COALESCE(notworking, 0)) > 0 THEN 'failing' ELSE 'working' END AS cameras
    FROM (SELECT DISTINCT * FROM dsrsecauto)
    WHERE dsrparamsname = 'CAMERA'
    GROUP BY ALL
),
happened AS (
    SELECT siid, CAST(occurdate AS DATE) AS day, COUNT(*) AS n
    FROM incidents
    WHERE reporttypeid IN (1, 2) AND statusid IN (1, 2)
    GROUP BY ALL
),
days AS (
    SELECT s.siid, s.vid, COALESCE(g.guards, 'unreported') AS guards, COALESCE(c.cameras, 'unreported') AS cameras, COALESCE(h.n, 0) AS n
    FROM site s
    CROSS JOIN (SELECT DATE '2023-04-01' + CAST(i AS INT) AS day FROM range(366) t(i)) d
    LEFT JOIN guards g ON g.siid = s.siid AND g.dsrdate = d.day
    LEFT JOIN cameras c ON c.siid = s.siid AND c.dsrdate = d.day
    LEFT JOIN happened h ON h.siid = s.siid AND h.day = d.day
    WHERE s.sistatus = 'ACTIVE'
),
usual AS (SELECT siid, SUM(n) AS n FROM days GROUP BY siid)
SELECT d.vid, v.vname, d.guards, d.cameras, COUNT(*) AS site_days, COUNT(*) FILTER (d.n > 0) AS incident_days,
       CAST(SUM(d.n) AS BIGINT) AS incidents, CAST(SUM(u.n) AS DOUBLE) / 366 AS expected_incidents
FROM days d
JOIN usual u ON u.siid = d.siid
LEFT JOIN vertical v ON v.vid = d.vid
GROUP BY ALL
