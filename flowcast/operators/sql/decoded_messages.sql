-- Every message with its monitor, its speed and, if it is invalid, the reason.
SELECT partition_no, offset_no, payload,
       make_timestamp(epoch_us(sent_at)) AS sent_at,
       make_timestamp(epoch_us(logged_at)) AS logged_at,
       monitor_id,
       CASE WHEN regexp_full_match(speed_text, '[+-]?[0-9]+') THEN TRY_CAST(speed_text AS INTEGER) END AS speed,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN monitor_id IS NULL THEN 'no_monitor'
            WHEN speed_text IS NULL THEN 'no_speed'
            WHEN speed IS NULL THEN 'bad_speed' END AS reason
FROM (
    SELECT *, parsed ->> '$.monitor_id' AS monitor_id, parsed ->> '$.speed' AS speed_text
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS parsed FROM sensor_messages)
)
