-- Vigilance cases per active site over the range, the whole last day included.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid, COUNT(*) AS vigilance
    FROM vigilance
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00'
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.vigilance, 0) AS BIGINT) AS vigilance
FROM active a
LEFT JOIN p ON p.siid = a.siid
