-- The models that can score, with one list of weights per class; that of class 0 is all zeros.
SELECT model_path,
       [[if(c = 0, 0, weights[15 * (c - 1) + j]) FOR j IN range(1, 16)] FOR c IN range(11)] AS by_class
FROM saved_models
WHERE num_features = 15 AND num_classes = 11 AND len(weights) = 150 AND len([w FOR w IN weights IF isfinite(w)]) = 150
