-- The distinct uploads, with a null body where it is no JSON. DuckDB respells numbers and nested values,
-- so statements on uploads hold only for those written in its own spelling.
SELECT DISTINCT upload_id, shape, CASE WHEN json_valid(body) THEN body END AS body
FROM gateway_uploads
