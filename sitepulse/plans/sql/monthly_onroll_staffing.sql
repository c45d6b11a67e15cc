-- Monthly own security staffing per active site: sums of available, required and gap
-- divided by the number of kept rows, truncated; trainees excluded.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsrsecstaffonroll
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND dsrparamsname IS NOT NULL
      AND dsrparamsname NOT IN ('TRAINEE')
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
           SUM(COALESCE(required, 0)) AS required,
           SUM(COALESCE(gap, 0)) AS gap,
           COUNT(*) AS n
    FROM kept
    GROUP BY siid, m
)
SELECT CAST(row_number() OVER (ORDER BY o.siid, year(g.m), month(g.m)) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       CAST(month(g.m) AS INT) AS month,
       CAST(quarter(g.m - INTERVAL 3 MONTH) AS INT) AS quarter,
       upper(strftime(g.m, '%b')) AS monthname,
       CAST(year(g.m) AS INT) AS year,
       CAST(g.available // g.n AS BIGINT) AS available,
       CAST(g.required // g.n AS BIGINT) AS required,
       CAST(g.gap // g.n AS BIGINT) AS gap
FROM monthly g
JOIN org o ON o.siid = g.siid
