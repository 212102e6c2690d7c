CREATE OR REPLACE TEMPORARY FUNCTION {fn}(
  reference STRING, person_id STRING, txn_ts TIMESTAMP_NTZ, amount DECIMAL(19,2), partner STRING, product STRING,
  card_product STRING, card_id STRING, is_reverse SMALLINT, params STRING)
RETURNS TABLE (amount DECIMAL(21,4), percent DECIMAL(10,2), comment STRING, daily_avl DECIMAL(32,4), avl DECIMAL(32,4), reply_json STRING)
RETURN
WITH r AS (
  SELECT {fn}.reference AS reference, {fn}.person_id AS person_id, {fn}.amount AS amount, {fn}.partner AS partner,
    {fn}.product AS product, {fn}.card_product AS card_product, {fn}.is_reverse AS is_reverse, {fn}.params AS params,
    try_parse_json(concat('[', {fn}.params, ',"{end_mark}"]')) AS wrapped
),
j AS (
  SELECT r.*, CASE WHEN try_variant_get(wrapped, '$[1]', 'string') = '{end_mark}' AND try_variant_get(wrapped, '$[2]', 'variant') IS NULL
                   THEN try_variant_get(wrapped, '$[0]', 'variant') END AS pj
  FROM r
),
k AS (
  SELECT j.*, try_variant_get(pj, '$.MCC', 'variant') AS mcc_v, try_variant_get(pj, '$.CB_PERCENT', 'variant') AS cbp FROM j
),
m AS (
  SELECT k.*,
    CASE WHEN NOT is_variant_null(mcc_v) THEN try_variant_get(mcc_v, '$', 'string') END AS mcc,
    cbp IS NOT NULL AND NOT is_variant_null(cbp) AS cbp_present,
    CASE WHEN schema_of_variant(cbp) RLIKE '^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)'
         THEN try_variant_get(cbp, '$', 'decimal(38,10)') END AS cbp_num,
    CASE WHEN schema_of_variant(cbp) = 'STRING' THEN try_variant_get(cbp, '$', 'string') END AS cbp_text
  FROM k
),
w AS (
  SELECT m.*, coalesce(cbp_num IS NOT NULL AND cbp_num = floor(cbp_num), false) AS whole_number,
    coalesce(cbp_text RLIKE '^[0-9]+\\z', false) AS whole_text
  FROM m
),
flags AS (
  SELECT w.*,
    pc.code IS NULL OR dp.code IS NOT NULL OR dm.code IS NOT NULL AS denied,
    (w.params IS NOT NULL AND w.pj IS NULL)
      OR (w.product = '{override_product}' AND w.cbp_present AND NOT (w.whole_number OR w.whole_text)) AS bad_params,
    CASE WHEN w.product = '{override_product}' AND w.cbp_present THEN
      CASE WHEN w.whole_number THEN try_cast(w.cbp_num AS DECIMAL(10,2)) WHEN w.whole_text THEN try_cast(w.cbp_text AS DECIMAL(10,2)) END
    END AS cb_override
  FROM w
  LEFT JOIN {views}_partner_codes pc ON pc.code = w.partner
  LEFT JOIN {views}_deny_product dp ON dp.code = w.card_product
  LEFT JOIN {views}_deny_mcc dm ON dm.code = w.mcc
),
routed AS (
  SELECT flags.*,
    CASE WHEN denied THEN 'denied' WHEN person_id IS NULL THEN 'ignored'
         WHEN reference IS NULL AND is_reverse = 0 THEN 'quote' ELSE 'other' END AS route
  FROM flags
),
prof AS (
  SELECT b.amount, b.partner, li.client_code,
    CASE WHEN ea.code IS NOT NULL THEN 'ECO_A' WHEN eb.code IS NOT NULL THEN 'ECO_B'
         WHEN b.partner = '{capped}' THEN 'CAPPED' WHEN b.product = '{travel}' THEN 'TRAVEL' ELSE 'STANDARD' END AS programme,
    CAST(CASE WHEN ea.code IS NOT NULL OR eb.code IS NOT NULL OR b.partner = '{capped}' THEN 0
         ELSE li.guaranteed_pct + li.transaction_pct END AS DECIMAL(10,2)) AS rate_base,
    CAST(CASE WHEN ea.code IS NOT NULL THEN ea.pct_1 WHEN eb.code IS NOT NULL THEN eb.pct_1
         WHEN b.partner <> '{capped}' AND b.product = '{travel}' THEN coalesce(pr.pct_2, 0)
         ELSE coalesce(b.cb_override, pr.pct_1, 0) + coalesce(pr.pct_2, 0) END AS DECIMAL(10,2)) AS rate_partner,
    CAST(CASE WHEN ea.code IS NULL AND eb.code IS NULL AND b.partner <> '{capped}' AND b.product = '{travel}'
         THEN coalesce(pr.pct_1, 0) ELSE 0 END AS DECIMAL(9,2)) AS rate_display,
    CAST(CASE WHEN b.partner = '{capped}' THEN 0 ELSE tl.pct_1 END AS DECIMAL(9,2)) AS reduced_pct,
    CAST(CASE WHEN b.partner = '{capped}' THEN 0 ELSE tl.amount_3 END AS DECIMAL(19,2)) AS reduced_band,
    CAST(CASE WHEN ea.code IS NOT NULL THEN ea.amount_1 WHEN eb.code IS NOT NULL THEN eb.amount_1
         ELSE coalesce(sp.amount_1, tl.amount_1) END AS DECIMAL(19,2)) AS txn_cap,
    CAST(CASE WHEN ea.code IS NOT NULL THEN ea.amount_2 WHEN eb.code IS NOT NULL THEN eb.amount_2
         WHEN b.partner = '{capped}' THEN cx.amount_2 ELSE tl.amount_2 END AS DECIMAL(19,2)) AS month_cap,
    cx.amount_1 AS capx_daily_cap, cx.amount_2 AS capx_lifetime_cap,
    coalesce(u.month_standard, 0) AS month_standard, coalesce(u.month_eco_a, 0) AS month_eco_a,
    coalesce(u.month_eco_b, 0) AS month_eco_b, coalesce(u.lifetime_capped, 0) AS lifetime_capped,
    coalesce(u.today_capped, 0) AS today_capped
  FROM (SELECT * FROM routed WHERE route = 'quote' AND NOT bad_params) b
  LEFT JOIN {views}_latest li ON li.person_id = b.person_id
  LEFT JOIN {views}_usage u ON u.client_code = li.client_code
  LEFT JOIN {views}_eco_a ea ON ea.code = b.card_product
  LEFT JOIN {views}_eco_b eb ON eb.code = b.card_product
  LEFT JOIN {views}_partner_rates pr ON pr.code = b.partner AND pr.sub_code = b.product
  LEFT JOIN {views}_tiers tl ON tl.code = li.tier
  LEFT JOIN {views}_special sp ON sp.code = b.product AND b.product NOT IN ({no_special})
  LEFT JOIN {views}_special cx ON cx.code = '{capped}'
),
allow AS (
  SELECT prof.*,
    CAST(CASE programme WHEN 'ECO_A' THEN month_eco_a WHEN 'ECO_B' THEN month_eco_b
         WHEN 'CAPPED' THEN lifetime_capped ELSE month_standard END AS DECIMAL(31,4)) AS used,
    CAST(CASE WHEN partner = '{capped}' THEN coalesce(capx_daily_cap - today_capped, 0) END AS DECIMAL(32,4)) AS daily_left,
    CASE WHEN partner = '{capped}' AND today_capped = {daily_stop} THEN 0 ELSE 1 END AS stop_switch
  FROM prof
),
head AS (
  SELECT allow.*, CAST(month_cap + reduced_band - used AS DECIMAL(33,4)) AS headroom,
    CAST(CASE WHEN used < month_cap THEN stop_switch * round(amount * (rate_base + rate_partner) / 100, 2)
         WHEN programme IN ('ECO_A', 'ECO_B') THEN 0
         WHEN used < month_cap + reduced_band THEN stop_switch * round(amount * reduced_pct / 100, 2)
         WHEN used >= month_cap + reduced_band THEN 0 END AS DECIMAL(21,4)) AS p
  FROM allow
),
priced AS (
  SELECT head.*,
    CAST(CASE
      WHEN programme IN ('ECO_A', 'ECO_B') THEN CASE WHEN p + used <= month_cap THEN least(p, txn_cap) ELSE month_cap - used END
      WHEN partner = '{capped}' AND stop_switch = 0 THEN 0
      WHEN partner = '{capped}' AND daily_left <= p AND headroom >= 0 THEN daily_left
      WHEN p <= txn_cap AND p <= headroom AND headroom > 0 THEN p
      WHEN p > txn_cap AND txn_cap <= headroom THEN txn_cap
      WHEN txn_cap > headroom AND (p >= txn_cap OR (p > 0 AND p <= txn_cap)) THEN headroom
      ELSE 0 END AS DECIMAL(21,4)) AS cashback_amount,
    CAST(CASE WHEN used < month_cap THEN rate_base + rate_partner + rate_display
         WHEN used < month_cap + reduced_band THEN reduced_pct ELSE 0 END AS DECIMAL(10,2)) AS cashback_percent,
    CASE
      WHEN partner = '{capped}' AND stop_switch = 0 THEN 'daily limit'
      WHEN (partner = '{capped}' AND daily_left <= p AND headroom >= 0)
        OR (p <= txn_cap AND p <= headroom AND headroom > 0)
        OR (p > txn_cap AND txn_cap <= headroom)
        OR (txn_cap > headroom AND (p >= txn_cap OR (p > 0 AND p <= txn_cap))) THEN 'quoted'
      WHEN headroom <= 0 THEN 'limit reached'
      ELSE 'error' END AS outcome,
    CASE WHEN partner = '{capped}' THEN daily_left ELSE used END AS dv,
    CASE WHEN partner = '{capped}' THEN capx_lifetime_cap - lifetime_capped END AS av
  FROM head
),
replies AS (
  SELECT CAST(0 AS DECIMAL(21,4)) AS amount, CAST(0 AS DECIMAL(10,2)) AS percent, 'denied' AS comment,
    CAST(NULL AS DECIMAL(32,4)) AS daily_avl, CAST(NULL AS DECIMAL(32,4)) AS avl
  FROM routed WHERE route = 'denied'
  UNION ALL
  SELECT cashback_amount, cashback_percent, outcome,
    CAST(CASE WHEN headroom <= 0 AND dv IS NOT NULL THEN 0 ELSE dv END AS DECIMAL(32,4)),
    CAST(CASE WHEN headroom <= 0 AND av IS NOT NULL THEN 0 ELSE av END AS DECIMAL(32,4))
  FROM priced
)
SELECT amount, percent, comment, daily_avl, avl,
  to_json(map('cashbackAmount', CAST(amount AS STRING), 'cashbackPercent', CAST(percent AS STRING), 'comment', comment,
              'dailyAvlCashback', CAST(daily_avl AS STRING), 'avlCashback', CAST(avl AS STRING))) AS reply_json
FROM replies
