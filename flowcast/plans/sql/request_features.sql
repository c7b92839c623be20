SELECT request_id, layout, target_id,
       features[1] AS x0, features[2] AS x1, features[3] AS x2, features[4] AS x3, features[5] AS x4,
       features[6] AS x5, features[7] AS x6, features[8] AS x7, features[9] AS x8, features[10] AS x9,
       features[11] AS x10, features[12] AS x11, features[13] AS x12, features[14] AS x13, features[15] AS x14
FROM request_vectors
WHERE layout IN ('training', 'serving')
