-- Monthly contracted guard strength for March 2024 after a month-to-date run on every
-- day of the month: the values of the whole month; a site's id is given by the run of
-- the first day it has a kept row, numbered after the maximum in order of site.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsragencysecstaff
    WHERE dsrdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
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
    SELECT siid,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(authorized, 0)) AS authorized,
           SUM(COALESCE(deficiency, 0)) AS deficiency,
           COUNT(DISTINCT dsrdate) AS days,
           MIN(dsrdate) AS first_day
    FROM kept
    GROUP BY siid
)
SELECT CAST(row_number() OVER (ORDER BY g.first_day, o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       3 AS month,
       4 AS quarter,
       'MAR' AS monthname,
       2024 AS year,
       CAST(g.available // g.days AS BIGINT) AS available,
       CAST(g.authorized // g.days AS BIGINT) AS authorized,
       CAST(g.deficiency // g.days AS BIGINT) AS deficiency
FROM monthly g
JOIN org o ON o.siid = g.siid
