WITH picked AS (
    SELECT upload_id, body, body ->> '$.lanes' AS lanes_text, body ->> '$.radio.level' AS level_text
    FROM uploads
    WHERE shape = 'status'
)
SELECT upload_id, json_type(body) IS NOT DISTINCT FROM 'OBJECT' AS parsed,
       body ->> '$.monitor_id' AS monitor_id, body ->> '$.site' AS site,
       CASE WHEN regexp_full_match(lanes_text, '[+-]?[0-9]+') THEN TRY_CAST(lanes_text AS INTEGER) END AS lanes,
       CASE WHEN json_type(body, '$.voltage') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (body ->> '$.voltage')::DOUBLE END AS voltage,
       CASE WHEN json_type(body, '$.online') = 'BOOLEAN' THEN (body ->> '$.online')::BOOLEAN END AS online,
       CASE WHEN regexp_full_match(level_text, '[+-]?[0-9]+') THEN TRY_CAST(level_text AS INTEGER) END AS radio_level
FROM picked
