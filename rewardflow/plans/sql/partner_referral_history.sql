SELECT x.customer_id AS owner_id, x.customer_id AS counterpart_id, CAST(x.status AS VARCHAR) AS referral_type,
  x.change_date AS created_at, CAST(x.amount AS DECIMAL(22,3)) AS amount, x.status, x.txn_id,
  x.po.units AS units, x.po.card_ref AS card_ref, x.counterpart_name AS name, 'PARTNER' AS source
FROM (
  SELECT q.*, unnest(CASE WHEN len(q.kept) = 0 THEN [NULL] ELSE q.kept END) AS po
  FROM (SELECT r.*, list_filter(COALESCE(r.payouts, []), lambda e: e.kind = 'REFERRAL' AND e.status = '11') AS kept
        FROM referral_rewards r) q
) x
