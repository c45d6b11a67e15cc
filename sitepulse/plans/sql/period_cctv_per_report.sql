-- Per active site, the sum of cleaned cctv over its highlights forms in range (copies
-- once) divided by the number of forms, truncated; only sites above 0.
SELECT h.siid, CAST(SUM(CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END) // COUNT(*) AS BIGINT) AS cctv
FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31') h
JOIN site s ON s.siid = h.siid AND s.sistatus = 'ACTIVE'
GROUP BY h.siid
HAVING SUM(CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END) // COUNT(*) > 0
