-- Monthly device health per active site and device type as written: sums divided by that
-- type's distinct report days, truncated.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsrsecauto
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND available <> 0
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
monthly AS (
    SELECT siid, CAST(date_trunc('month', dsrdate) AS DATE) AS m, dsrparamsname,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(working, 0)) AS working,
           SUM(COALESCE(notworking, 0)) AS notworking,
           COUNT(DISTINCT dsrdate) AS days
    FROM kept
    GROUP BY siid, m, dsrparamsname
)
SELECT CAST(row_number() OVER (ORDER BY year(g.m), month(g.m), o.siid, g.dsrparamsname NULLS FIRST) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       CAST(month(g.m) AS INT) AS month,
       CAST(quarter(g.m - INTERVAL 3 MONTH) AS INT) AS quarter,
       upper(strftime(g.m, '%b')) AS monthname,
       CAST(year(g.m) AS INT) AS year,
       g.dsrparamsname,
       CAST(g.available // g.days AS BIGINT) AS available,
       CAST(g.working // g.days AS BIGINT) AS working,
       CAST(g.notworking // g.days AS BIGINT) AS notworking
FROM monthly g
JOIN org o ON o.siid = g.siid
