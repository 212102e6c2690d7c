-- Every request with its screening flags, CB_PERCENT override and route.
SELECT x.*,
  CASE WHEN denied THEN 'denied'
       WHEN person_id IS NULL THEN 'ignored'
       WHEN reference IS NULL AND is_reverse = 0 THEN 'quote'
       WHEN reference IS NOT NULL AND is_reverse = 0 THEN 'post'
       WHEN reference IS NOT NULL AND is_reverse = 1 THEN 'reverse'
       ELSE 'ignored' END AS route
FROM (
  SELECT y.*,
    unknown_partner OR denied_product OR denied_mcc AS denied,
    (params IS NOT NULL AND pj IS NULL) OR (product = 'MOTOR' AND cbp_present AND NOT cbp_whole) AS bad_params,
    CASE WHEN product = 'MOTOR' AND cbp_present AND cbp_whole THEN CAST(cbp_text AS DECIMAL(10,2)) END AS cb_override
  FROM (
    SELECT z.*,
      z.partner NOT IN (SELECT code FROM lookup_dict WHERE dict_name = 'PARTNER_RATE') AS unknown_partner,
      COALESCE(z.card_product IN (SELECT code FROM lookup_dict WHERE dict_name = 'DENY' AND sub_code = 'PRODUCT'), false) AS denied_product,
      COALESCE((z.pj ->> '$.MCC') IN (SELECT code FROM lookup_dict WHERE dict_name = 'DENY' AND sub_code = 'MCC'), false) AS denied_mcc,
      COALESCE(json_type(z.pj, '$.CB_PERCENT') NOT IN ('NULL'), false) AS cbp_present,
      COALESCE(CASE json_type(z.pj, '$.CB_PERCENT')
        WHEN 'BIGINT' THEN true WHEN 'UBIGINT' THEN true
        WHEN 'DOUBLE' THEN TRY_CAST(z.pj ->> '$.CB_PERCENT' AS DOUBLE) = floor(TRY_CAST(z.pj ->> '$.CB_PERCENT' AS DOUBLE))
        WHEN 'VARCHAR' THEN regexp_full_match(z.pj ->> '$.CB_PERCENT', '[0-9]+')
        ELSE false END, false) AS cbp_whole,
      z.pj ->> '$.CB_PERCENT' AS cbp_text
    FROM (SELECT r.*, CASE WHEN json_valid(r.params) THEN r.params END AS pj FROM cashback_requests r) z
  ) y
) x
