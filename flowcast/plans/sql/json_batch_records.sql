SELECT upload_id, item.key::INTEGER AS pos, item.value ->> '$.monitor_id' AS monitor_id,
       CASE WHEN regexp_full_match(item.value ->> '$.speed', '[+-]?[0-9]+')
            THEN TRY_CAST(item.value ->> '$.speed' AS INTEGER) END AS speed
FROM (SELECT * FROM uploads WHERE shape = 'batch' AND json_type(body) = 'ARRAY'), json_each(body) AS item
