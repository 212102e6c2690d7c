SELECT request_id, amount, percent, comment, daily_avl, avl,
  json_object('cashbackAmount', CAST(amount AS VARCHAR), 'cashbackPercent', CAST(percent AS VARCHAR), 'comment', comment,
              'dailyAvlCashback', CAST(daily_avl AS VARCHAR), 'avlCashback', CAST(avl AS VARCHAR)) AS reply_json
FROM (
  SELECT request_id, CAST(0 AS DECIMAL(21,4)) AS amount, CAST(0 AS DECIMAL(10,2)) AS percent, 'denied' AS comment,
    CAST(NULL AS DECIMAL(32,4)) AS daily_avl, CAST(NULL AS DECIMAL(32,4)) AS avl
  FROM screened_requests WHERE route = 'denied'
  UNION ALL
  SELECT request_id, cashback_amount, cashback_percent, outcome,
    CAST(CASE WHEN headroom <= 0 AND dv IS NOT NULL THEN 0 ELSE dv END AS DECIMAL(32,4)),
    CAST(CASE WHEN headroom <= 0 AND av IS NOT NULL THEN 0 ELSE av END AS DECIMAL(32,4))
  FROM (SELECT q.*, CASE WHEN partner = 'CAPX' THEN daily_left ELSE used END AS dv,
          CASE WHEN partner = 'CAPX' THEN capx_lifetime_cap - lifetime_capped END AS av FROM quote_full q) x
) y
