SELECT entry_id, payer AS payer_ref, dense_rank() OVER (ORDER BY payer) - 1 AS payer_code
FROM (SELECT entry_id, coalesce(payer_ref, 'missing') AS payer FROM clean_entries)
