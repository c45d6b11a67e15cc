-- Access-control devices per site and day (every site id): sums over the eight access-
-- control types.
SELECT siid, dsrdate AS date,
       CAST(SUM(COALESCE(available, 0)) AS BIGINT) AS acs_avl,
       CAST(SUM(COALESCE(working, 0)) AS BIGINT) AS acs_working,
       CAST(SUM(COALESCE(notworking, 0)) AS BIGINT) AS acs_notworking
FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
  AND dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES'))
GROUP BY siid, dsrdate
