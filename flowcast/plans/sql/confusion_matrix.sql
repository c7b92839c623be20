WITH counts AS (
    SELECT label, forecast_class, count(target_id) AS cases
    FROM (SELECT (range // 11)::INTEGER AS label, (range % 11)::INTEGER AS forecast_class FROM range(121))
    LEFT JOIN scored_examples USING (label, forecast_class)
    GROUP BY ALL
)
SELECT label, forecast_class, cases AS examples,
       cases / nullif(sum(cases) OVER (PARTITION BY label), 0) AS share_of_label,
       cases / nullif(sum(cases) OVER (PARTITION BY forecast_class), 0) AS share_of_forecast
FROM counts
