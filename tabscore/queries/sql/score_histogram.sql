SELECT model_name, bin::INT AS bin, bin / 20 AS lower_edge,
  count(*) FILTER (own_bin = bin) AS n_rows, avg((own_bin = bin)::INT) AS share
FROM (
  SELECT model_name, least(floor(probability * 20), 19) AS own_bin, unnest(range(20)) AS bin
  FROM prediction_log WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability))
GROUP BY model_name, bin
