-- The class forecast for each answerable request in each layout.
SELECT request_id, request_time, target_id, layout, model_path,
       list_position(margins, list_max(margins)) - 1 AS forecast_class
FROM (
    SELECT *, [list_dot_product(w, features) FOR w IN by_class] AS margins
    FROM request_vectors JOIN served_models USING (target_id)
)
