SELECT partition_no, offset_no, payload, reason
FROM decoded_messages
WHERE reason IS NOT NULL
