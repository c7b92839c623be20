SELECT target_id, slot::INTEGER AS slot, count(*) AS examples, count(*) - count(seen) AS defaulted,
       avg(used) AS mean_value, stddev_samp(used) AS std_value, min(used) AS min_value, max(used) AS max_value
FROM (SELECT target_id, unnest(range(15)) AS slot, unnest(observed) AS seen, unnest(features) AS used FROM examples)
GROUP BY ALL
