-- Daily contracted guard strength: per active site and report day, sums of available,
-- approved (reported as authorized) and deficiency over kept rows.
WITH kept AS (
    SELECT DISTINCT *
    FROM dsragencysecstaff
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND dsrparamsname IS NOT NULL
      AND dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF')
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
    SELECT siid, dsrdate,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(approved, 0)) AS authorized,
           SUM(COALESCE(deficiency, 0)) AS deficiency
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
       CAST(g.available AS BIGINT) AS available,
       CAST(g.authorized AS BIGINT) AS authorized,
       CAST(g.deficiency AS BIGINT) AS deficiency
FROM daily g
JOIN org o ON o.siid = g.siid
