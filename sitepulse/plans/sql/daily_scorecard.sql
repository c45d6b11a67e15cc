-- Daily site scorecard: per active site-day with a highlights form, the highest-seq
-- form's cleaned counters widened with same-day sums of own staff, agency staff and
-- devices (no gates or exclusions, copies once, 0 without rows); the percent available
-- is 0 without agency rows and NULL when nothing is authorized.
WITH org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
hl AS (
    SELECT siid, dsrdate,
           CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END AS cctv,
           CASE WHEN trim(acs) IS NULL OR trim(acs) IN ('null', '') THEN 0 ELSE CAST(trim(acs) AS BIGINT) END AS acs,
           CASE WHEN (toolboxsecurity IS NULL OR trim(toolboxsecurity) = 'null') OR (toolboxsafety IS NULL OR trim(toolboxsafety) = 'null') THEN 0
                ELSE CASE WHEN trim(toolboxsecurity) IS NULL OR trim(toolboxsecurity) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsecurity) AS BIGINT) END + CASE WHEN trim(toolboxsafety) IS NULL OR trim(toolboxsafety) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsafety) AS BIGINT) END END AS toolbox,
           CASE WHEN (trainingonroll IS NULL OR trim(trainingonroll) = 'null') OR (trainingoffroll IS NULL OR trim(trainingoffroll) = 'null') THEN 0
                ELSE CASE WHEN trim(trainingonroll) IS NULL OR trim(trainingonroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingonroll) AS BIGINT) END + CASE WHEN trim(trainingoffroll) IS NULL OR trim(trainingoffroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingoffroll) AS BIGINT) END END AS training,
           CASE WHEN trim(securitymockdrills) IS NULL OR trim(securitymockdrills) IN ('null', '') THEN 0 ELSE CAST(trim(securitymockdrills) AS BIGINT) END AS securitymockdrills,
           CASE WHEN trim(surpriseround) IS NULL OR trim(surpriseround) IN ('null', '') THEN 0 ELSE CAST(trim(surpriseround) AS BIGINT) END AS surpriseround
    FROM (
        SELECT *, row_number() OVER (PARTITION BY siid, dsrdate ORDER BY seq DESC) AS rn
        FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    )
    WHERE rn = 1
),
staff AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(required, 0)) AS sec_staff_req,
           SUM(COALESCE(available, 0)) AS sec_staff_avl,
           SUM(COALESCE(gap, 0)) AS sec_staff_def
    FROM (SELECT DISTINCT * FROM dsrsecstaffonroll WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid, dsrdate
),
agency AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(authorized, 0)) AS agency_auth,
           SUM(COALESCE(available, 0)) AS agency_avl,
           SUM(COALESCE(deficiency, 0)) AS agency_def,
           COUNT(DISTINCT dsrparamsname) AS agency_count
    FROM (SELECT DISTINCT * FROM dsragencysecstaff WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid, dsrdate
),
dev AS (
    SELECT siid, dsrdate,
           SUM(COALESCE(available, 0)) FILTER (WHERE dsrparamsname = 'CAMERA') AS cctv_avl,
           SUM(COALESCE(working, 0)) FILTER (WHERE dsrparamsname = 'CAMERA') AS cctv_working,
           SUM(COALESCE(notworking, 0)) FILTER (WHERE dsrparamsname = 'CAMERA') AS cctv_notworking,
           SUM(COALESCE(available, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')) AS acs_avl,
           SUM(COALESCE(working, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')) AS acs_working,
           SUM(COALESCE(notworking, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')) AS acs_notworking,
           SUM(COALESCE(available, 0)) AS total_device_avl,
           SUM(COALESCE(working, 0)) AS total_device_working,
           SUM(COALESCE(notworking, 0)) AS total_device_notworking
    FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid, dsrdate
)
SELECT CAST(row_number() OVER (ORDER BY h.dsrdate, o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       h.dsrdate AS date,
       CAST(month(h.dsrdate) AS INT) AS month,
       CAST(quarter(h.dsrdate) AS INT) AS quarter,
       upper(strftime(h.dsrdate, '%b')) AS monthname,
       CAST(year(h.dsrdate) AS INT) AS year,
       CAST(COALESCE(h.cctv, 0) AS BIGINT) AS cctv,
       CAST(COALESCE(h.acs, 0) AS BIGINT) AS acs,
       CAST(COALESCE(h.toolbox, 0) AS BIGINT) AS toolbox,
       CAST(COALESCE(h.training, 0) AS BIGINT) AS training,
       CAST(COALESCE(h.securitymockdrills, 0) AS BIGINT) AS securitymockdrills,
       CAST(COALESCE(h.surpriseround, 0) AS BIGINT) AS surpriseround,
       CAST(1 AS INT) AS sitecount,
       CAST(COALESCE(s.sec_staff_req, 0) AS BIGINT) AS sec_staff_req,
       CAST(COALESCE(s.sec_staff_avl, 0) AS BIGINT) AS sec_staff_avl,
       CAST(COALESCE(s.sec_staff_def, 0) AS BIGINT) AS sec_staff_def,
       CAST(COALESCE(a.agency_auth, 0) AS BIGINT) AS agency_auth,
       CAST(COALESCE(a.agency_avl, 0) AS BIGINT) AS agency_avl,
       CAST(COALESCE(a.agency_def, 0) AS BIGINT) AS agency_def,
       CAST(COALESCE(a.agency_count, 0) AS BIGINT) AS agency_count,
       CASE WHEN a.siid IS NULL THEN CAST(0 AS DECIMAL(10, 0))
            WHEN a.agency_auth = 0 THEN NULL
            ELSE CAST(round(100 * CAST(a.agency_avl AS DOUBLE) / a.agency_auth) AS DECIMAL(10, 0)) END AS agency_avl_avg,
       CAST(COALESCE(d.cctv_avl, 0) AS BIGINT) AS cctv_avl,
       CAST(COALESCE(d.cctv_working, 0) AS BIGINT) AS cctv_working,
       CAST(COALESCE(d.cctv_notworking, 0) AS BIGINT) AS cctv_notworking,
       CAST(COALESCE(d.acs_avl, 0) AS BIGINT) AS acs_avl,
       CAST(COALESCE(d.acs_working, 0) AS BIGINT) AS acs_working,
       CAST(COALESCE(d.acs_notworking, 0) AS BIGINT) AS acs_notworking,
       CAST(COALESCE(d.total_device_avl, 0) AS BIGINT) AS total_device_avl,
       CAST(COALESCE(d.total_device_working, 0) AS BIGINT) AS total_device_working,
       CAST(COALESCE(d.total_device_notworking, 0) AS BIGINT) AS total_device_notworking
FROM hl h
JOIN org o ON o.siid = h.siid
LEFT JOIN staff s ON s.siid = h.siid AND s.dsrdate = h.dsrdate
LEFT JOIN agency a ON a.siid = h.siid AND a.dsrdate = h.dsrdate
LEFT JOIN dev d ON d.siid = h.siid AND d.dsrdate = h.dsrdate
