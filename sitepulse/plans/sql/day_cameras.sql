-- Cameras per site and day (every site id): sums over devices typed exactly CAMERA.
SELECT siid, dsrdate AS date,
       CAST(SUM(COALESCE(available, 0)) AS BIGINT) AS cctv_avl,
       CAST(SUM(COALESCE(working, 0)) AS BIGINT) AS cctv_working,
       CAST(SUM(COALESCE(notworking, 0)) AS BIGINT) AS cctv_notworking
FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
  AND dsrparamsname = 'CAMERA')
GROUP BY siid, dsrdate
