WITH classes AS (
  SELECT model_name, district, count(*) AS n_samples, avg((actual = prediction)::INT) AS accuracy,
    avg((actual = class)::INT) AS share,
    coalesce(avg((actual = class)::INT) FILTER (prediction = class), 0) AS precision,
    coalesce(avg((prediction = class)::INT) FILTER (actual = class), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
  FROM (SELECT *, unnest([0, 1]) AS class FROM outcomes WHERE prediction IN (0, 1))
  LEFT JOIN clean_businesses USING (business_id)
  GROUP BY model_name, district, class
)
SELECT model_name, district, n_samples, accuracy, sum(share * precision) AS weighted_precision,
  sum(share * recall) AS weighted_recall, sum(share * f1) AS weighted_f1
FROM classes
GROUP BY ALL
