-- Daily contracted guard strength loaded from the rows entered before 2024-03-01,
-- then reloaded from all rows: site-days of the first load keep their ids and take
-- the new sums; site-days only late rows create are numbered after the maximum.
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
early_keys AS (
    SELECT k.siid, k.dsrdate, row_number() OVER (ORDER BY k.dsrdate, k.siid) AS rowid
    FROM (SELECT DISTINCT siid, dsrdate FROM kept WHERE createdon < TIMESTAMP '2024-03-01 00:00:00') k
    JOIN org o ON o.siid = k.siid
),
daily AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(available, 0)) AS available,
           SUM(COALESCE(approved, 0)) AS authorized,
           SUM(COALESCE(deficiency, 0)) AS deficiency
    FROM kept
    GROUP BY siid, dsrdate
),
labelled AS (
    SELECT o.*, g.dsrdate, g.available, g.authorized, g.deficiency, e.rowid AS early_id
    FROM daily g
    JOIN org o ON o.siid = g.siid
    LEFT JOIN early_keys e ON e.siid = g.siid AND e.dsrdate = g.dsrdate
),
numbered AS (
    SELECT *, CASE WHEN early_id IS NOT NULL THEN early_id
                   ELSE (SELECT COALESCE(max(rowid), 0) FROM early_keys)
                        + row_number() OVER (PARTITION BY early_id IS NULL ORDER BY dsrdate, siid) END AS rowid
    FROM labelled
)
SELECT CAST(rowid AS BIGINT) AS rowid,
       vid, buid, siid, vname, buname, siname, vcode, bucode, sicode,
       dsrdate AS date,
       CAST(month(dsrdate) AS INT) AS month,
       CAST(quarter(dsrdate) AS INT) AS quarter,
       upper(strftime(dsrdate, '%b')) AS monthname,
       CAST(year(dsrdate) AS INT) AS year,
       CAST(available AS BIGINT) AS available,
       CAST(authorized AS BIGINT) AS authorized,
       CAST(deficiency AS BIGINT) AS deficiency
FROM numbered
