-- Profile rows with usage at 2026-06-20 and the allowance columns.
SELECT q.*,
  CAST(q.month_cap + q.reduced_band - q.used AS DECIMAL(33,4)) AS headroom
FROM (
  SELECT p.*,
    COALESCE(u.month_standard, 0) AS month_standard, COALESCE(u.month_eco_a, 0) AS month_eco_a,
    COALESCE(u.month_eco_b, 0) AS month_eco_b, COALESCE(u.lifetime_capped, 0) AS lifetime_capped,
    COALESCE(u.today_capped, 0) AS today_capped,
    CAST(CASE p.programme WHEN 'ECO_A' THEN COALESCE(u.month_eco_a, 0) WHEN 'ECO_B' THEN COALESCE(u.month_eco_b, 0)
         WHEN 'CAPPED' THEN COALESCE(u.lifetime_capped, 0) ELSE COALESCE(u.month_standard, 0) END AS DECIMAL(31,4)) AS used,
    CAST(CASE WHEN p.partner = 'CAPX' THEN COALESCE(p.capx_daily_cap - COALESCE(u.today_capped, 0), 0) END AS DECIMAL(32,4)) AS daily_left,
    CASE WHEN p.partner = 'CAPX' AND COALESCE(u.today_capped, 0) = 1000 THEN 0 ELSE 1 END AS stop_switch
  FROM profile_full p LEFT JOIN client_usage_totals u ON u.client_code = p.client_code
) q
