-- Data-quality counts per fact table over the rows as stored, copies included.
SELECT 'dsragencysecstaff' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.dsrid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       count(*) FILTER (WHERE f.dsrparamsname IS NULL) AS null_category
FROM dsragencysecstaff f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'dsrsecstaffonroll' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.dsrid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       count(*) FILTER (WHERE f.dsrparamsname IS NULL) AS null_category
FROM dsrsecstaffonroll f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'dsrsecauto' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.dsrid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       count(*) FILTER (WHERE f.dsrparamsname IS NULL) AS null_category
FROM dsrsecauto f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'dsrvisitormvmt' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.dsrid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       count(*) FILTER (WHERE f.dsrparamsname IS NULL) AS null_category
FROM dsrvisitormvmt f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'dsrkeyhighlights' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.seq) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       CAST(NULL AS BIGINT) AS null_category
FROM dsrkeyhighlights f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'dsrstatus' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.dsrstatusid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       CAST(NULL AS BIGINT) AS null_category
FROM dsrstatus f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'incidents' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.incidentid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       CAST(NULL AS BIGINT) AS null_category
FROM incidents f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'intelligence' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.intelligenceid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       CAST(NULL AS BIGINT) AS null_category
FROM intelligence f
LEFT JOIN site s ON s.siid = f.siid
UNION ALL
SELECT 'vigilance' AS table_name,
       count(*) AS rows,
       count(*) - count(DISTINCT f.vigilanceid) AS copies,
       count(*) FILTER (WHERE s.siid IS NULL) AS unknown_site,
       count(*) FILTER (WHERE s.siid IS NOT NULL AND (s.sistatus IS NULL OR s.sistatus <> 'ACTIVE')) AS inactive_site,
       CAST(NULL AS BIGINT) AS null_category
FROM vigilance f
LEFT JOIN site s ON s.siid = f.siid
