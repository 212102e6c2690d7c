-- Rule profile with the request fields pricing needs.
SELECT b.request_id, li.client_code, li.tier,
  CASE WHEN ea.code IS NOT NULL THEN 'ECO_A' WHEN eb.code IS NOT NULL THEN 'ECO_B'
       WHEN b.partner = 'CAPX' THEN 'CAPPED' WHEN b.product = 'TRIPS' THEN 'TRAVEL' ELSE 'STANDARD' END AS programme,
  CAST(CASE WHEN ea.code IS NOT NULL OR eb.code IS NOT NULL OR b.partner = 'CAPX' THEN 0
       ELSE li.guaranteed_pct + li.transaction_pct END AS DECIMAL(10,2)) AS rate_base,
  CAST(CASE WHEN ea.code IS NOT NULL THEN ea.pct_1 WHEN eb.code IS NOT NULL THEN eb.pct_1
       WHEN b.product = 'TRIPS' THEN COALESCE(pr.pct_2, 0)
       ELSE COALESCE(b.cb_override, pr.pct_1, 0) + COALESCE(pr.pct_2, 0) END AS DECIMAL(10,2)) AS rate_partner,
  CAST(CASE WHEN ea.code IS NULL AND eb.code IS NULL AND b.partner <> 'CAPX' AND b.product = 'TRIPS'
       THEN COALESCE(pr.pct_1, 0) ELSE 0 END AS DECIMAL(9,2)) AS rate_display,
  CAST(CASE WHEN b.partner = 'CAPX' THEN 0 ELSE tl.pct_1 END AS DECIMAL(9,2)) AS reduced_pct,
  CAST(CASE WHEN b.partner = 'CAPX' THEN 0 ELSE tl.amount_3 END AS DECIMAL(19,2)) AS reduced_band,
  CAST(CASE WHEN ea.code IS NOT NULL THEN ea.amount_1 WHEN eb.code IS NOT NULL THEN eb.amount_1
       ELSE COALESCE(sp.amount_1, tl.amount_1) END AS DECIMAL(19,2)) AS txn_cap,
  CAST(CASE WHEN ea.code IS NOT NULL THEN ea.amount_2 WHEN eb.code IS NOT NULL THEN eb.amount_2
       WHEN b.partner = 'CAPX' THEN cx.amount_2 ELSE tl.amount_2 END AS DECIMAL(19,2)) AS month_cap,
  b.person_id, b.partner, b.product, b.amount, b.route, b.reference, b.received_at, b.txn_ts, b.is_reverse,
  cx.amount_1 AS capx_daily_cap, cx.amount_2 AS capx_lifetime_cap
FROM (SELECT * FROM screened_requests WHERE person_id IS NOT NULL AND NOT bad_params) b
LEFT JOIN latest_loyalty_indicator li ON li.person_id = b.person_id
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'ECO_A_CARD') ea ON ea.code = b.card_product
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'ECO_B_CARD') eb ON eb.code = b.card_product
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'PARTNER_RATE') pr ON pr.code = b.partner AND pr.sub_code = b.product
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'TIER_LIMIT') tl ON tl.code = li.tier
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'SPECIAL_LIMIT') sp
  ON sp.code = b.product AND b.product NOT IN ('TRIPS', 'AUTO')
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'SPECIAL_LIMIT' AND code = 'CAPX') cx ON true
