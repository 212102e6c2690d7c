SELECT r.request_id, r.reference, r.is_reverse,
  CASE WHEN r.in_ledger THEN 'ledger' ELSE 'batch' END AS source
FROM (
  SELECT s.request_id, s.reference, s.is_reverse,
    CASE WHEN s.route = 'post' THEN EXISTS (
           SELECT 1 FROM cashback_ledger l WHERE l.txn_id = s.reference AND l.is_return = 0
             AND CAST(l.txn_ts AS DATE) >= CAST(timezone('UTC', s.received_at) AS DATE) - 7)
         ELSE EXISTS (SELECT 1 FROM cashback_ledger l WHERE l.txn_id = s.reference AND l.is_return = 1) END AS in_ledger,
    EXISTS (SELECT 1 FROM screened_requests e WHERE e.route = s.route AND e.reference = s.reference
            AND e.request_id < s.request_id) AS in_batch
  FROM screened_requests s WHERE s.route IN ('post', 'reverse')
) r
WHERE r.in_ledger OR r.in_batch
