-- Quote pricing of allowance rows routed quote.
SELECT a.*,
  CAST(CASE
    WHEN a.programme IN ('ECO_A', 'ECO_B') THEN CASE WHEN a.p + a.used <= a.month_cap THEN least(a.p, a.txn_cap) ELSE a.month_cap - a.used END
    WHEN a.partner = 'CAPX' AND a.stop_switch = 0 THEN 0
    WHEN a.partner = 'CAPX' AND a.daily_left <= a.p AND a.headroom >= 0 THEN a.daily_left
    WHEN a.p <= a.txn_cap AND a.p <= a.headroom AND a.headroom > 0 THEN a.p
    WHEN a.p > a.txn_cap AND a.txn_cap <= a.headroom THEN a.txn_cap
    WHEN a.txn_cap > a.headroom AND (a.p >= a.txn_cap OR (a.p > 0 AND a.p <= a.txn_cap)) THEN a.headroom
    ELSE 0 END AS DECIMAL(21,4)) AS cashback_amount,
  CAST(CASE WHEN a.used < a.month_cap THEN a.rate_base + a.rate_partner + a.rate_display
       WHEN a.used < a.month_cap + a.reduced_band THEN a.reduced_pct ELSE 0 END AS DECIMAL(10,2)) AS cashback_percent,
  CASE
    WHEN a.partner = 'CAPX' AND a.stop_switch = 0 THEN 'daily limit'
    WHEN (a.partner = 'CAPX' AND a.daily_left <= a.p AND a.headroom >= 0)
      OR (a.p <= a.txn_cap AND a.p <= a.headroom AND a.headroom > 0)
      OR (a.p > a.txn_cap AND a.txn_cap <= a.headroom)
      OR (a.txn_cap > a.headroom AND (a.p >= a.txn_cap OR (a.p > 0 AND a.p <= a.txn_cap))) THEN 'quoted'
    WHEN a.headroom <= 0 THEN 'limit reached'
    ELSE 'error' END AS outcome
FROM (
  SELECT f.*,
    CAST(CASE WHEN f.used < f.month_cap THEN f.stop_switch * round(f.amount * (f.rate_base + f.rate_partner) * 0.01, 2)
         WHEN f.programme IN ('ECO_A', 'ECO_B') THEN 0
         WHEN f.used < f.month_cap + f.reduced_band THEN f.stop_switch * round(f.amount * f.reduced_pct * 0.01, 2)
         WHEN f.used >= f.month_cap + f.reduced_band THEN 0 END AS DECIMAL(21,4)) AS p
  FROM allowance_full f WHERE f.route = 'quote'
) a
