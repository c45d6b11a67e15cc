-- Per site and day (every site id), the highest-seq form's cleaned counters; a pair sum
-- is 0 when either side is NULL or 'null'.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY siid, dsrdate ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
)
SELECT siid, dsrdate AS date,
       CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END AS cctv,
       CASE WHEN trim(acs) IS NULL OR trim(acs) IN ('null', '') THEN 0 ELSE CAST(trim(acs) AS BIGINT) END AS acs,
       CASE WHEN (toolboxsecurity IS NULL OR trim(toolboxsecurity) = 'null') OR (toolboxsafety IS NULL OR trim(toolboxsafety) = 'null') THEN 0
            ELSE CASE WHEN trim(toolboxsecurity) IS NULL OR trim(toolboxsecurity) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsecurity) AS BIGINT) END + CASE WHEN trim(toolboxsafety) IS NULL OR trim(toolboxsafety) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsafety) AS BIGINT) END END AS toolbox,
       CASE WHEN (trainingonroll IS NULL OR trim(trainingonroll) = 'null') OR (trainingoffroll IS NULL OR trim(trainingoffroll) = 'null') THEN 0
            ELSE CASE WHEN trim(trainingonroll) IS NULL OR trim(trainingonroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingonroll) AS BIGINT) END + CASE WHEN trim(trainingoffroll) IS NULL OR trim(trainingoffroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingoffroll) AS BIGINT) END END AS training,
       CASE WHEN trim(securitymockdrills) IS NULL OR trim(securitymockdrills) IN ('null', '') THEN 0 ELSE CAST(trim(securitymockdrills) AS BIGINT) END AS securitymockdrills,
       CASE WHEN trim(surpriseround) IS NULL OR trim(surpriseround) IN ('null', '') THEN 0 ELSE CAST(trim(surpriseround) AS BIGINT) END AS surpriseround
FROM ranked
WHERE rn = 1
