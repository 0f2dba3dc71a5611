SELECT entry_id,
  year(occurred_at)::INT AS occurred_year, month(occurred_at)::INT AS occurred_month,
  day(occurred_at)::INT AS occurred_day, hour(occurred_at)::INT AS occurred_hour,
  year(received_at)::INT AS received_year, month(received_at)::INT AS received_month,
  day(received_at)::INT AS received_day, hour(received_at)::INT AS received_hour
FROM clean_entries
