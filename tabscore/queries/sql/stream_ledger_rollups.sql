SELECT business_id, count(*) AS n_entries, coalesce(sum(amount), 0)::BIGINT AS amount_sum,
  avg(amount) AS amount_mean, min(amount) AS amount_min, max(amount) AS amount_max,
  count(*) FILTER (on_credit) / count(*) AS credit_share
FROM clean_entries
WHERE business_id IS NOT NULL
GROUP BY business_id
