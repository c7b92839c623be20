-- The top-level members of the uploads that are JSON objects.
SELECT upload_id, shape, member.key AS name, member.value
FROM (SELECT * FROM uploads WHERE json_type(body) = 'OBJECT'), json_each(body) AS member
QUALIFY row_number() OVER (PARTITION BY upload_id, member.key ORDER BY member.id DESC) = 1
