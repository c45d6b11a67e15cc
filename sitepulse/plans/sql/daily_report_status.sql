-- Daily report workflow counts per active site and day: all status rows (copies once),
-- and those exactly COMPLETED, IN-PROGRESS and PENDING.
WITH s AS (
    SELECT DISTINCT *
    FROM dsrstatus
    WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
),
org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
g AS (
    SELECT siid, dsrdate,
           COUNT(*) AS total,
           COUNT(*) FILTER (WHERE dsrstatus = 'COMPLETED') AS complete,
           COUNT(*) FILTER (WHERE dsrstatus = 'IN-PROGRESS') AS inprogress,
           COUNT(*) FILTER (WHERE dsrstatus = 'PENDING') AS pending
    FROM s
    GROUP BY siid, dsrdate
)
SELECT CAST(row_number() OVER (ORDER BY g.dsrdate, o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       g.dsrdate,
       CAST(month(g.dsrdate) AS INT) AS month,
       CAST(quarter(g.dsrdate) AS INT) AS quarter,
       upper(strftime(g.dsrdate, '%b')) AS monthname,
       CAST(year(g.dsrdate) AS INT) AS year,
       CAST(total AS BIGINT) AS total,
       CAST(complete AS BIGINT) AS complete,
       CAST(inprogress AS BIGINT) AS inprogress,
       CAST(pending AS BIGINT) AS pending
FROM g
JOIN org o ON o.siid = g.siid
