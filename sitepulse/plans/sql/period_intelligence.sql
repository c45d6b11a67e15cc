-- Intelligence inputs per active site over the range, the whole last day included.
WITH active AS (
    SELECT siid FROM site WHERE sistatus = 'ACTIVE'
),
p AS (
    SELECT siid, COUNT(*) AS intelligence
    FROM intelligence
    WHERE intelligencedate >= TIMESTAMP '2023-04-01 00:00:00' AND intelligencedate < TIMESTAMP '2024-04-01 00:00:00'
    GROUP BY siid
)
SELECT a.siid,
       CAST(COALESCE(p.intelligence, 0) AS BIGINT) AS intelligence
FROM active a
LEFT JOIN p ON p.siid = a.siid
