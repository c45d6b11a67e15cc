-- Own security staff per site and day over all roles (every site id): sums of required,
-- available and gap, copies once.
SELECT siid, dsrdate AS date,
       CAST(SUM(COALESCE(required, 0)) AS BIGINT) AS sec_staff_req,
       CAST(SUM(COALESCE(available, 0)) AS BIGINT) AS sec_staff_avl,
       CAST(SUM(COALESCE(gap, 0)) AS BIGINT) AS sec_staff_def
FROM (SELECT DISTINCT * FROM dsrsecstaffonroll WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
GROUP BY siid, dsrdate
