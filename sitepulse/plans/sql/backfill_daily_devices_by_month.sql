-- A month-by-month backfill of daily device health equals one run over the year:
-- the same statement as the daily device report.
-- Daily device health per active site over all types, rows with nothing working dropped:
-- sums of working, available and notworking.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsrsecauto
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND working <> 0
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
daily AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(working, 0)) AS working,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(notworking, 0)) AS notworking
    FROM kept
    GROUP BY siid, dsrdate
)
SELECT CAST(row_number() OVER (ORDER BY g.dsrdate, o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       g.dsrdate AS date,
       CAST(month(g.dsrdate) AS INT) AS month,
       CAST(quarter(g.dsrdate) AS INT) AS quarter,
       upper(strftime(g.dsrdate, '%b')) AS monthname,
       CAST(year(g.dsrdate) AS INT) AS year,
       CAST(g.working AS BIGINT) AS working,
       CAST(g.available AS BIGINT) AS available,
       CAST(g.notworking AS BIGINT) AS notworking,
       CAST(1 AS INT) AS sitecount
FROM daily g
JOIN org o ON o.siid = g.siid
