SELECT request_id, 'bad_params' AS reason FROM screened_requests
WHERE bad_params AND route IN ('quote', 'post', 'reverse')
UNION ALL
SELECT request_id, 'tied_snapshot' FROM screened_requests s
WHERE route = 'post' AND (SELECT count(*) FROM latest_loyalty_indicator li WHERE li.person_id = s.person_id) >= 2
UNION ALL
SELECT request_id, 'zero_original' FROM screened_requests s
WHERE route = 'reverse' AND EXISTS (SELECT 1 FROM cashback_ledger l WHERE l.txn_id = s.reference AND l.is_return = 0
  AND l.user_channel = 'SUPER_APP' AND l.amount = 0)
UNION ALL
SELECT request_id, 'refund_too_large' FROM screened_requests s
WHERE route = 'reverse' AND EXISTS (SELECT 1 FROM cashback_ledger l WHERE l.txn_id = s.reference AND l.is_return = 0
  AND l.user_channel = 'SUPER_APP' AND l.amount > 0 AND abs(s.amount) >= 99999.995 * l.amount)
