-- Names written in several ways that differ in case or outer spaces alone.
WITH entries AS (
    SELECT DISTINCT 'dsragencysecstaff' AS table_name, dsrid, siid, dsrdate, dsrparamsname FROM dsragencysecstaff
    UNION ALL SELECT DISTINCT 'dsrsecstaffonroll', dsrid, siid, dsrdate, dsrparamsname FROM dsrsecstaffonroll
    UNION ALL SELECT DISTINCT 'dsrsecauto', dsrid, siid, dsrdate, dsrparamsname FROM dsrsecauto
    UNION ALL SELECT DISTINCT 'dsrvisitormvmt', dsrid, siid, dsrdate, dsrparamsname FROM dsrvisitormvmt
),
spellings AS (
    SELECT table_name, upper(trim(dsrparamsname, ' ')) AS name, dsrparamsname AS spelling,
           COUNT(*) AS rows, COUNT(DISTINCT siid) AS sites, MAX(dsrdate) AS last_day
    FROM entries
    WHERE trim(dsrparamsname, ' ') <> ''
    GROUP BY ALL
)
SELECT table_name, name, spelling,
       (SELECT o.spelling FROM spellings o WHERE o.table_name = s.table_name AND o.name = s.name ORDER BY o.rows DESC, o.spelling LIMIT 1) AS preferred,
       rows, sites, last_day
FROM spellings s
WHERE (SELECT COUNT(*) FROM spellings o WHERE o.table_name = s.table_name AND o.name = s.name) > 1
