-- The valid messages.
SELECT *, date_trunc('minute', logged_at) + INTERVAL 1 MINUTE AS arrival_minute
FROM decoded_messages
WHERE reason IS NULL
