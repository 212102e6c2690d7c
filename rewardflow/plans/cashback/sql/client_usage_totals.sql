-- Usage per client at the reporting date 2026-06-20.
SELECT client_code,
  SUM(CASE WHEN live AND in_month AND NOT excluded THEN cashback ELSE 0 END) AS month_standard,
  SUM(CASE WHEN live AND in_month AND channel IN ('ECO_A', 'ECO_A_PARTNER') THEN cashback ELSE 0 END) AS month_eco_a,
  SUM(CASE WHEN live AND in_month AND channel = 'ECO_B' THEN cashback ELSE 0 END) AS month_eco_b,
  SUM(CASE WHEN live AND channel = 'CAPX' THEN cashback ELSE 0 END) AS lifetime_capped,
  SUM(CASE WHEN live AND channel = 'CAPX' AND day = DATE '2026-06-20' THEN cashback ELSE 0 END) AS today_capped
FROM (
  SELECT l.client_code, l.cashback, l.channel, CAST(l.txn_ts AS DATE) AS day,
    l.row_status IS DISTINCT FROM 'D' AS live,
    CAST(l.txn_ts AS DATE) >= DATE '2026-06-01' AND CAST(l.txn_ts AS DATE) < DATE '2026-07-01' AS in_month,
    COALESCE(l.channel IN (SELECT code FROM lookup_dict WHERE dict_name = 'EXCLUDED_CHANNEL'), false) AS excluded
  FROM cashback_ledger l WHERE l.client_code IS NOT NULL
) t
GROUP BY client_code
