-- Whole-range incident counts per active site (0 without incidents) for incidents of
-- type and status 1 or 2; the whole last day counts.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid,
           COUNT(*) FILTER (WHERE reporttypeid = 1) AS incidentinformation,
           COUNT(*) FILTER (WHERE reporttypeid = 2) AS incidentreportable,
           COUNT(*) FILTER (WHERE statusid = 1) AS incidentopen,
           COUNT(*) FILTER (WHERE statusid = 2) AS incidentclose
    FROM incidents
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00'
      AND reporttypeid IN (1, 2) AND statusid IN (1, 2)
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.incidentinformation, 0) AS BIGINT) AS incidentinformation,
       CAST(COALESCE(p.incidentreportable, 0) AS BIGINT) AS incidentreportable,
       CAST(COALESCE(p.incidentopen, 0) AS BIGINT) AS incidentopen,
       CAST(COALESCE(p.incidentclose, 0) AS BIGINT) AS incidentclose
FROM active a
LEFT JOIN p ON p.siid = a.siid
