-- Per active site, sums of every form's cleaned counters (copies once) divided by the
-- 366 days of the range, truncated; each side of a pair is cleaned alone.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid,
           SUM(CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END) // 366 AS cctv,
           SUM(CASE WHEN trim(acs) IS NULL OR trim(acs) IN ('null', '') THEN 0 ELSE CAST(trim(acs) AS BIGINT) END) // 366 AS acs,
           SUM(CASE WHEN trim(toolboxsecurity) IS NULL OR trim(toolboxsecurity) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsecurity) AS BIGINT) END + CASE WHEN trim(toolboxsafety) IS NULL OR trim(toolboxsafety) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsafety) AS BIGINT) END) // 366 AS toolboxtalk,
           SUM(CASE WHEN trim(trainingonroll) IS NULL OR trim(trainingonroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingonroll) AS BIGINT) END + CASE WHEN trim(trainingoffroll) IS NULL OR trim(trainingoffroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingoffroll) AS BIGINT) END) // 366 AS training,
           SUM(CASE WHEN trim(securitymockdrills) IS NULL OR trim(securitymockdrills) IN ('null', '') THEN 0 ELSE CAST(trim(securitymockdrills) AS BIGINT) END) // 366 AS mockdrill,
           SUM(CASE WHEN trim(surpriseround) IS NULL OR trim(surpriseround) IN ('null', '') THEN 0 ELSE CAST(trim(surpriseround) AS BIGINT) END) // 366 AS surprisecheck
    FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.cctv, 0) AS BIGINT) AS cctv,
       CAST(COALESCE(p.acs, 0) AS BIGINT) AS acs,
       CAST(COALESCE(p.toolboxtalk, 0) AS BIGINT) AS toolboxtalk,
       CAST(COALESCE(p.training, 0) AS BIGINT) AS training,
       CAST(COALESCE(p.mockdrill, 0) AS BIGINT) AS mockdrill,
       CAST(COALESCE(p.surprisecheck, 0) AS BIGINT) AS surprisecheck
FROM active a
LEFT JOIN p ON p.siid = a.siid
