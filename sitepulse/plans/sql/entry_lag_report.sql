-- Days from report day to entry day per report row (copies, same id, once), for report
-- days in April 2023 - March 2024, bucketed per fact table that records an entry time.
WITH lag AS (
    SELECT 'dsragencysecstaff' AS table_name, date_diff('day', dsrdate, CAST(createdon AS DATE)) AS d
    FROM (SELECT DISTINCT dsrid, dsrdate, createdon FROM dsragencysecstaff
          WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    UNION ALL
    SELECT 'dsrsecstaffonroll', date_diff('day', dsrdate, CAST(createdon AS DATE))
    FROM (SELECT DISTINCT dsrid, dsrdate, createdon FROM dsrsecstaffonroll
          WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    UNION ALL
    SELECT 'dsrsecauto', date_diff('day', dsrdate, CAST(createdon AS DATE))
    FROM (SELECT DISTINCT dsrid, dsrdate, createdon FROM dsrsecauto
          WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    UNION ALL
    SELECT 'dsrvisitormvmt', date_diff('day', dsrdate, CAST(createdon AS DATE))
    FROM (SELECT DISTINCT dsrid, dsrdate, createdon FROM dsrvisitormvmt
          WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    UNION ALL
    SELECT 'dsrkeyhighlights', date_diff('day', dsrdate, CAST(createdon AS DATE))
    FROM (SELECT DISTINCT seq, dsrdate, createdon FROM dsrkeyhighlights
          WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
),
tables AS (
    SELECT * FROM (VALUES ('dsragencysecstaff'), ('dsrsecstaffonroll'), ('dsrsecauto'), ('dsrvisitormvmt'),
                          ('dsrkeyhighlights')) t(table_name)
)
SELECT t.table_name,
       CAST(COUNT(l.d) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE l.d < 0) AS BIGINT) AS before_day,
       CAST(COUNT(*) FILTER (WHERE l.d = 0) AS BIGINT) AS same_day,
       CAST(COUNT(*) FILTER (WHERE l.d = 1) AS BIGINT) AS next_day,
       CAST(COUNT(*) FILTER (WHERE l.d BETWEEN 2 AND 7) AS BIGINT) AS within_week,
       CAST(COUNT(*) FILTER (WHERE l.d BETWEEN 8 AND 31) AS BIGINT) AS within_month,
       CAST(COUNT(*) FILTER (WHERE l.d > 31) AS BIGINT) AS later,
       CAST(MAX(l.d) AS INT) AS max_lag_days
FROM tables t
LEFT JOIN lag l ON l.table_name = t.table_name
GROUP BY t.table_name
