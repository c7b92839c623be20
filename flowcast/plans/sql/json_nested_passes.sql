WITH passes AS (
    SELECT upload_id, name AS monitor_id, item.key::INTEGER AS pos, item.value AS pass
    FROM upload_members m, json_each(m.value) AS item
    WHERE shape = 'passes' AND json_type(m.value) = 'ARRAY' AND item.type = 'OBJECT'
)
SELECT upload_id, monitor_id, pos, member.key AS member_name, member.value ->> '$' AS member_text
FROM passes, json_each(pass) AS member
QUALIFY row_number() OVER (PARTITION BY upload_id, monitor_id, pos, member.key ORDER BY member.id DESC) = 1
