-- The examples of targets with a current model, the class that it forecasts and that class's probability.
SELECT target_id, label_minute, label, guess, published_at,
       list_position(margins, list_max(margins)) - 1 AS forecast_class,
       1 / list_sum([exp(margin - list_max(margins)) FOR margin IN margins]) AS probability
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM examples
    JOIN served_models USING (target_id)
)
