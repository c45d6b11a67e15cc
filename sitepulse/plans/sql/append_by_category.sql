-- Daily contracted staff per vendor for March 2024, appended twice: the first run
-- numbers its rows 1..n, the second the same rows n+1..2n, in the same order.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsragencysecstaff
    WHERE dsrdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
      AND available <> 0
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
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(authorized, 0)) AS authorized,
           SUM(COALESCE(deficiency, 0)) AS deficiency
    FROM kept
    GROUP BY siid, dsrdate, dsrparamsname
),
one_run AS (
    SELECT row_number() OVER (ORDER BY g.dsrdate, o.siid, g.dsrparamsname NULLS FIRST) AS rn,
           o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
           g.dsrdate, g.dsrparamsname, g.available, g.authorized, g.deficiency
    FROM daily g
    JOIN org o ON o.siid = g.siid
),
runs AS (
    SELECT rn AS rowid, * FROM one_run
    UNION ALL
    SELECT rn + (SELECT count(*) FROM one_run) AS rowid, * FROM one_run
)
SELECT CAST(rowid AS BIGINT) AS rowid,
       vid, buid, siid, vname, buname, siname, vcode, bucode, sicode,
       dsrdate AS date,
       CAST(month(dsrdate) AS INT) AS month,
       CAST(quarter(dsrdate) AS INT) AS quarter,
       upper(strftime(dsrdate, '%b')) AS monthname,
       CAST(year(dsrdate) AS INT) AS year,
       dsrparamsname,
       CAST(available AS BIGINT) AS available,
       CAST(authorized AS BIGINT) AS authorized,
       CAST(deficiency AS BIGINT) AS deficiency
FROM runs
