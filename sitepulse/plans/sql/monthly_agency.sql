-- Monthly contracted guard strength: per active site and calendar month, sums of
-- available, authorized and deficiency over kept rows divided by their distinct report
-- days, truncated toward zero.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsragencysecstaff
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND dsrparamsname IS NOT NULL
      AND dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF', 'CANTEEN SERVICES PERSONNEL')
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
    SELECT siid, CAST(date_trunc('month', dsrdate) AS DATE) AS m,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(authorized, 0)) AS authorized,
           SUM(COALESCE(deficiency, 0)) AS deficiency,
           COUNT(DISTINCT dsrdate) AS days
    FROM kept
    GROUP BY siid, m
)
SELECT CAST(row_number() OVER (ORDER BY year(g.m), month(g.m), o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       CAST(month(g.m) AS INT) AS month,
       CAST(quarter(g.m - INTERVAL 3 MONTH) AS INT) AS quarter,
       upper(strftime(g.m, '%b')) AS monthname,
       CAST(year(g.m) AS INT) AS year,
       CAST(g.available // g.days AS BIGINT) AS available,
       CAST(g.authorized // g.days AS BIGINT) AS authorized,
       CAST(g.deficiency // g.days AS BIGINT) AS deficiency
FROM monthly g
JOIN org o ON o.siid = g.siid
