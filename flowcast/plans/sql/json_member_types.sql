WITH objects AS (
    SELECT row_number() OVER () AS message, logged_at,
           CASE WHEN coalesce(reason, '') NOT IN ('empty', 'not_object') THEN payload END AS payload
    FROM decoded_messages
), typed AS (
    SELECT logged_at, member.key AS member_name, member.type
    FROM objects, json_each(payload) AS member
    QUALIFY row_number() OVER (PARTITION BY message, member.key ORDER BY member.id DESC) = 1
)
SELECT member_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM typed
GROUP BY ALL
