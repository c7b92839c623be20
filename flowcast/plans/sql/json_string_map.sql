SELECT upload_id, name AS member_name, value ->> '$' AS member_text
FROM upload_members
WHERE shape = 'status'
