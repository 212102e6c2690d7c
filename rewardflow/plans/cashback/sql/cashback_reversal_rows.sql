-- Ratio q in whole cents, rounded half away from zero, computed on integers to stay exact.
SELECT o.txn_id, o.txn_ts, o.reference, o.client_code, CAST(r.amount AS DECIMAL(19,2)) AS amount,
  CAST(CASE WHEN o.amount > r.amount THEN -round(q.q_cents * o.cashback * 0.01, 4) ELSE -o.cashback END AS DECIMAL(21,4)) AS cashback,
  CAST(q.q_cents AS DECIMAL(9,2)) AS percent,
  o.channel, CAST(1 AS SMALLINT) AS is_return, o.product, 'SUPER_APP' AS user_channel, CAST(NULL AS VARCHAR) AS row_status
FROM screened_requests r
JOIN cashback_ledger o ON o.txn_id = r.reference AND o.is_return = 0 AND o.user_channel = 'SUPER_APP' AND o.amount > 0,
LATERAL (SELECT CAST(sign(r.amount) * ((abs(CAST(r.amount * 100 AS HUGEINT)) * 200 + CAST(o.amount * 100 AS HUGEINT))
         // (2 * CAST(o.amount * 100 AS HUGEINT))) AS HUGEINT) AS q_cents) q
WHERE r.route = 'reverse' AND r.request_id NOT IN (SELECT request_id FROM cashback_retry_detection)
