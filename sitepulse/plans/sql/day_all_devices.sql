-- All security devices per site and day (every site id), any type or none.
SELECT siid, dsrdate AS date,
       CAST(SUM(COALESCE(available, 0)) AS BIGINT) AS total_device_avl,
       CAST(SUM(COALESCE(working, 0)) AS BIGINT) AS total_device_working,
       CAST(SUM(COALESCE(notworking, 0)) AS BIGINT) AS total_device_notworking
FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
GROUP BY siid, dsrdate
