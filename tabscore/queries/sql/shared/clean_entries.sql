SELECT DISTINCT * EXCLUDE (channel, payer_ref),
  nullif(regexp_replace(COLUMNS(['channel', 'payer_ref']),
    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
FROM ledger_entries
