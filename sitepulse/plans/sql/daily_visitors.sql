-- Daily visitors in and out per active site and visitor type as written; no row gated or
-- excluded.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsrvisitormvmt
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
daily AS (
    SELECT siid, dsrdate, dsrparamsname,
           SUM(COALESCE(invisitor, 0)) AS invisitorsystem,
           SUM(COALESCE(outvisitor, 0)) AS outvisitorsystem
    FROM kept
    GROUP BY siid, dsrdate, dsrparamsname
)
SELECT CAST(row_number() OVER (ORDER BY g.dsrdate, o.siid, g.dsrparamsname NULLS FIRST) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       g.dsrdate AS date,
       CAST(month(g.dsrdate) AS INT) AS month,
       CAST(quarter(g.dsrdate) AS INT) AS quarter,
       upper(strftime(g.dsrdate, '%b')) AS monthname,
       CAST(year(g.dsrdate) AS INT) AS year,
       g.dsrparamsname,
       CAST(g.invisitorsystem AS BIGINT) AS invisitorsystem,
       CAST(g.outvisitorsystem AS BIGINT) AS outvisitorsystem
FROM daily g
JOIN org o ON o.siid = g.siid
