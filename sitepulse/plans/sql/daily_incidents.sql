-- Daily incident counts per active site and calendar day of occurdate, for incidents
-- whose type and status are both 1 or 2; the whole last day of the range counts.
WITH i AS (
    SELECT siid, CAST(occurdate AS DATE) AS d, reporttypeid, statusid
    FROM incidents
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00'
      AND reporttypeid IN (1, 2) AND statusid IN (1, 2)
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
g AS (
    SELECT siid, d,
           COUNT(*) FILTER (WHERE reporttypeid = 1) AS incidentinformation,
           COUNT(*) FILTER (WHERE reporttypeid = 2) AS incidentreportable,
           COUNT(*) FILTER (WHERE statusid = 1) AS incidentopen,
           COUNT(*) FILTER (WHERE statusid = 2) AS incidentclose
    FROM i
    GROUP BY siid, d
)
SELECT CAST(row_number() OVER (ORDER BY o.siid, g.d) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       g.d AS date,
       CAST(month(g.d) AS INT) AS month,
       CAST(quarter(g.d) AS INT) AS quarter,
       upper(strftime(g.d, '%b')) AS monthname,
       CAST(year(g.d) AS INT) AS year,
       CAST(incidentinformation AS BIGINT) AS incidentinformation,
       CAST(incidentreportable AS BIGINT) AS incidentreportable,
       CAST(incidentopen AS BIGINT) AS incidentopen,
       CAST(incidentclose AS BIGINT) AS incidentclose,
       CAST(incidentinformation + incidentreportable AS BIGINT) AS incidentcount,
       CAST(1 AS INT) AS sitecount
FROM g
JOIN org o ON o.siid = g.siid
