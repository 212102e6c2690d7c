SELECT m.invitee_id AS owner_id, m.inviter_id AS counterpart_id, t.code AS referral_type, m.created_at,
  CAST(t.amount_1 AS DECIMAL(22,3)) AS amount, CAST(3 AS SMALLINT) AS status, m.txn_id,
  CAST(NULL AS DECIMAL(22,3)) AS units, CAST(NULL AS VARCHAR) AS card_ref, m.inviter_name AS name, 'REFERRAL' AS source
FROM referral_members m
LEFT JOIN (SELECT * FROM lookup_dict WHERE dict_name = 'REFERRAL_TYPE' AND code = 'friend_activation') t ON true
WHERE m.is_error = false AND m.activation_paid = false
