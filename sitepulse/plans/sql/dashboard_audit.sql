-- Site-days whose figure, summed over all entries, differs from the sum over those entered by noon of the next day.
WITH entries AS (
    SELECT DISTINCT 'daily_offroll' AS report, dsrid, siid, dsrdate, createdon, available AS figure
    FROM dsragencysecstaff
    WHERE dsrparamsname NOT IN ('FACILITY SUPPORT POOL', 'HOUSEKEEPING CONTRACT STAFF')
    UNION ALL
    SELECT DISTINCT 'daily_onroll', dsrid, siid, dsrdate, createdon, available FROM dsrsecstaffonroll WHERE dsrparamsname <> 'TRAINEE'
    UNION ALL
    SELECT DISTINCT 'daily_devices', dsrid, siid, dsrdate, createdon, working FROM dsrsecauto
),
days AS (
    SELECT report, siid, dsrdate AS date,
           SUM(figure) FILTER (createdon <= dsrdate + INTERVAL 36 HOURS) AS stored,
           SUM(figure) AS actual
    FROM entries
    WHERE figure <> 0 AND dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
      AND siid IN (SELECT siid FROM site WHERE sistatus = 'ACTIVE')
    GROUP BY ALL
)
SELECT report, siid, date, CASE WHEN stored IS NULL THEN 'missing' ELSE 'changed' END AS finding,
       CAST(stored AS BIGINT) AS stored, CAST(actual AS BIGINT) AS actual
FROM days
WHERE stored IS DISTINCT FROM actual
