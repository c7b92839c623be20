SELECT forecast_class, count(*) AS forecasts, avg(probability) AS mean_probability,
       avg((forecast_class = label)::INTEGER) AS hit_share, mean_probability - hit_share AS overconfidence
FROM scored_examples
WHERE label_minute > published_at
GROUP BY forecast_class
