SELECT district, count(*) AS n_businesses, avg(n_entries) AS mean_entries,
  avg(amount_sum) AS mean_of_sums, stddev_pop(amount_sum) AS std_of_sums,
  max(amount_sum) AS max_of_sums, avg(amount_mean) AS mean_of_means,
  first(top_channel ORDER BY votes DESC, top_channel) FILTER (top_channel IS NOT NULL)
    AS top_channel
FROM (
  SELECT *, count(*) OVER (PARTITION BY district, top_channel) AS votes
  FROM business_rollups JOIN clean_businesses USING (business_id))
GROUP BY district
