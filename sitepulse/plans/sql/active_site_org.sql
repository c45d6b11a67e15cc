-- Every site whose status is exactly ACTIVE with its own ids, name and code and the
-- labels of its vertical and business (NULL when absent).
WITH org AS (
    SELECT s.vid, s.buid, s.siid, v.vname, b.buname, s.siname, v.vcode, b.bucode, s.sicode
    FROM site s
    LEFT JOIN vertical v ON v.vid = s.vid
    LEFT JOIN business b ON b.buid = s.buid
    WHERE s.sistatus = 'ACTIVE'
)
SELECT * FROM org
