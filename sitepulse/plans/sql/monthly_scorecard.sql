-- Period scorecard for April 2023 - March 2024 taken as one 366-day period labelled APR
-- 2023, Q1: every active site, with incident, intelligence and vigilance counts and per-
-- calendar-day means (truncated) of highlights, own staff, agency staff and devices; no
-- gates or exclusions; 0 without rows.
WITH org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
),
inc AS (
    SELECT siid,
           COUNT(*) FILTER (WHERE reporttypeid = 1) AS incidentinformation,
           COUNT(*) FILTER (WHERE reporttypeid = 2) AS incidentreportable,
           COUNT(*) FILTER (WHERE statusid = 1) AS incidentopen,
           COUNT(*) FILTER (WHERE statusid = 2) AS incidentclose
    FROM incidents
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00'
      AND reporttypeid IN (1, 2) AND statusid IN (1, 2)
    GROUP BY siid
),
intel AS (
    SELECT siid, COUNT(*) AS intelligence FROM intelligence
    WHERE intelligencedate >= TIMESTAMP '2023-04-01 00:00:00' AND intelligencedate < TIMESTAMP '2024-04-01 00:00:00' GROUP BY siid
),
vig AS (
    SELECT siid, COUNT(*) AS vigilance FROM vigilance
    WHERE occurdate >= TIMESTAMP '2023-04-01 00:00:00' AND occurdate < TIMESTAMP '2024-04-01 00:00:00' GROUP BY siid
),
hl AS (
    SELECT siid,
           SUM(CASE WHEN trim(cctv) IS NULL OR trim(cctv) IN ('null', '') THEN 0 ELSE CAST(trim(cctv) AS BIGINT) END) // 366 AS cctv,
           SUM(CASE WHEN trim(acs) IS NULL OR trim(acs) IN ('null', '') THEN 0 ELSE CAST(trim(acs) AS BIGINT) END) // 366 AS acs,
           SUM(CASE WHEN trim(toolboxsecurity) IS NULL OR trim(toolboxsecurity) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsecurity) AS BIGINT) END + CASE WHEN trim(toolboxsafety) IS NULL OR trim(toolboxsafety) IN ('null', '') THEN 0 ELSE CAST(trim(toolboxsafety) AS BIGINT) END) // 366 AS toolboxtalk,
           SUM(CASE WHEN trim(trainingonroll) IS NULL OR trim(trainingonroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingonroll) AS BIGINT) END + CASE WHEN trim(trainingoffroll) IS NULL OR trim(trainingoffroll) IN ('null', '') THEN 0 ELSE CAST(trim(trainingoffroll) AS BIGINT) END) // 366 AS training,
           SUM(CASE WHEN trim(securitymockdrills) IS NULL OR trim(securitymockdrills) IN ('null', '') THEN 0 ELSE CAST(trim(securitymockdrills) AS BIGINT) END) // 366 AS mockdrill,
           SUM(CASE WHEN trim(surpriseround) IS NULL OR trim(surpriseround) IN ('null', '') THEN 0 ELSE CAST(trim(surpriseround) AS BIGINT) END) // 366 AS surprisecheck
    FROM (SELECT DISTINCT * FROM dsrkeyhighlights WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
),
staff AS (
    SELECT siid,
           SUM(COALESCE(required, 0)) // 366 AS sec_staff_req,
           SUM(COALESCE(available, 0)) // 366 AS sec_staff_avl,
           SUM(COALESCE(gap, 0)) // 366 AS sec_staff_def
    FROM (SELECT DISTINCT * FROM dsrsecstaffonroll WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
),
agency AS (
    SELECT siid,
           SUM(COALESCE(authorized, 0)) // 366 AS agency_auth,
           SUM(COALESCE(available, 0)) // 366 AS agency_avl,
           SUM(COALESCE(deficiency, 0)) // 366 AS agency_def
    FROM (SELECT DISTINCT * FROM dsragencysecstaff WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
),
dev AS (
    SELECT siid,
           COALESCE(SUM(COALESCE(available, 0)) FILTER (WHERE dsrparamsname = 'CAMERA' OR dsrparamsname IS NULL), 0) // 366 AS sec_auto_cctv_available,
           COALESCE(SUM(COALESCE(working, 0)) FILTER (WHERE dsrparamsname = 'CAMERA' OR dsrparamsname IS NULL), 0) // 366 AS sec_auto_cctv_working,
           COALESCE(SUM(COALESCE(notworking, 0)) FILTER (WHERE dsrparamsname = 'CAMERA' OR dsrparamsname IS NULL), 0) // 366 AS sec_auto_cctv_notworking,
           COALESCE(SUM(COALESCE(available, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')), 0) // 366 AS sec_auto_acs_available,
           COALESCE(SUM(COALESCE(working, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')), 0) // 366 AS sec_auto_acs_working,
           COALESCE(SUM(COALESCE(notworking, 0)) FILTER (WHERE dsrparamsname IN ('ACCESS CONTROL DEVICE', 'BOOM BARRIER', 'DOOR FRAME METAL DETECTOR', 'FLAP BARRIER', 'FRS', 'GATES', 'TRIPOD', 'TURN STILES')), 0) // 366 AS sec_auto_acs_notworking,
           SUM(COALESCE(available, 0)) // 366 AS sec_auto_total_available,
           SUM(COALESCE(working, 0)) // 366 AS sec_auto_total_working,
           SUM(COALESCE(notworking, 0)) // 366 AS sec_auto_total_notworking
    FROM (SELECT DISTINCT * FROM dsrsecauto WHERE dsrdate BETWEEN DATE '2023-04-01' AND DATE '2024-03-31')
    GROUP BY siid
)
SELECT CAST(row_number() OVER (ORDER BY o.siid) AS BIGINT) AS rowid,
       o.vid, o.buid, o.siid, o.vname, o.buname, o.siname, o.vcode, o.bucode, o.sicode,
       CAST(2023 AS INT) AS year,
       CAST(4 AS INT) AS month,
       'Q1' AS quarter,
       'APR' AS monthname,
       CAST(COALESCE(i.incidentinformation, 0) AS BIGINT) AS incidentinformation,
       CAST(COALESCE(i.incidentreportable, 0) AS BIGINT) AS incidentreportable,
       CAST(COALESCE(i.incidentopen, 0) AS BIGINT) AS incidentopen,
       CAST(COALESCE(i.incidentclose, 0) AS BIGINT) AS incidentclose,
       CAST(COALESCE(n.intelligence, 0) AS BIGINT) AS intelligence,
       CAST(COALESCE(v.vigilance, 0) AS BIGINT) AS vigilance,
       CAST(COALESCE(h.cctv, 0) AS BIGINT) AS cctv,
       CAST(COALESCE(h.acs, 0) AS BIGINT) AS acs,
       CAST(COALESCE(h.toolboxtalk, 0) AS BIGINT) AS toolboxtalk,
       CAST(COALESCE(h.training, 0) AS BIGINT) AS training,
       CAST(COALESCE(h.mockdrill, 0) AS BIGINT) AS mockdrill,
       CAST(COALESCE(h.surprisecheck, 0) AS BIGINT) AS surprisecheck,
       CAST(COALESCE(s.sec_staff_req, 0) AS BIGINT) AS sec_staff_req,
       CAST(COALESCE(s.sec_staff_avl, 0) AS BIGINT) AS sec_staff_avl,
       CAST(COALESCE(s.sec_staff_def, 0) AS BIGINT) AS sec_staff_def,
       CAST(COALESCE(a.agency_auth, 0) AS BIGINT) AS agency_auth,
       CAST(COALESCE(a.agency_avl, 0) AS BIGINT) AS agency_avl,
       CAST(COALESCE(a.agency_def, 0) AS BIGINT) AS agency_def,
       CAST(COALESCE(d.sec_auto_cctv_available, 0) AS BIGINT) AS sec_auto_cctv_available,
       CAST(COALESCE(d.sec_auto_cctv_working, 0) AS BIGINT) AS sec_auto_cctv_working,
       CAST(COALESCE(d.sec_auto_cctv_notworking, 0) AS BIGINT) AS sec_auto_cctv_notworking,
       CAST(COALESCE(d.sec_auto_acs_available, 0) AS BIGINT) AS sec_auto_acs_available,
       CAST(COALESCE(d.sec_auto_acs_working, 0) AS BIGINT) AS sec_auto_acs_working,
       CAST(COALESCE(d.sec_auto_acs_notworking, 0) AS BIGINT) AS sec_auto_acs_notworking,
       CAST(COALESCE(d.sec_auto_total_available, 0) AS BIGINT) AS sec_auto_total_available,
       CAST(COALESCE(d.sec_auto_total_working, 0) AS BIGINT) AS sec_auto_total_working,
       CAST(COALESCE(d.sec_auto_total_notworking, 0) AS BIGINT) AS sec_auto_total_notworking
FROM org o
LEFT JOIN inc i ON i.siid = o.siid
LEFT JOIN intel n ON n.siid = o.siid
LEFT JOIN vig v ON v.siid = o.siid
LEFT JOIN hl h ON h.siid = o.siid
LEFT JOIN staff s ON s.siid = o.siid
LEFT JOIN agency a ON a.siid = o.siid
LEFT JOIN dev d ON d.siid = o.siid
