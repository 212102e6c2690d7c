SELECT p.owner AS owner_id, p.counterpart AS counterpart_id, p.referral_type,
  COALESCE(p.po.txn_date, p.invitation_date) AS created_at, CAST(p.amount AS DECIMAL(22,3)) AS amount, p.status,
  COALESCE(m1.txn_id, m2.txn_id, p.txn_id) AS txn_id, p.po.units AS units, p.po.card_ref AS card_ref,
  CASE WHEN p.referral_type = 'friend_activation' THEN m2.inviter_name ELSE p.name END AS name, 'REFERRAL' AS source
FROM (
  SELECT x.*, TRY_CAST(trim(x.owner_id) AS BIGINT) AS owner, TRY_CAST(trim(x.counterpart_id) AS BIGINT) AS counterpart
  FROM (
    SELECT q.*, unnest(CASE WHEN len(q.kept) = 0 THEN [NULL] ELSE q.kept END) AS po
    FROM (SELECT r.*, list_filter(COALESCE(r.payouts, []), lambda e: e.kind = 'REFERRAL' AND e.status = '11') AS kept
          FROM referral_payments r WHERE r.status = 1) q
  ) x
) p
LEFT JOIN referral_members m1 ON p.referral_type = 'friend_invite' AND m1.is_error = false
  AND m1.inviter_id = p.owner AND m1.invitee_id = p.counterpart
LEFT JOIN referral_members m2 ON p.referral_type = 'friend_activation' AND m2.is_error = false AND m2.invitee_id = p.owner
