SELECT business_id, count(entry_id) AS n_entries, coalesce(sum(amount), 0)::BIGINT AS amount_sum,
  avg(amount) AS amount_mean, stddev_pop(amount) AS amount_std, min(amount) AS amount_min,
  max(amount) AS amount_max,
  count(*) FILTER (on_credit) / nullif(count(entry_id), 0) AS credit_share,
  count(DISTINCT payer_ref) AS n_payers,
  first(channel ORDER BY uses DESC, channel) FILTER (channel IS NOT NULL) AS top_channel
FROM businesses
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY business_id, channel) AS uses FROM clean_entries)
  USING (business_id)
GROUP BY business_id
