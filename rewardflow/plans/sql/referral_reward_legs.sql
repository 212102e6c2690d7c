-- Legs at 2026-06-20: inviter leg (agent_reward) and invitee leg (first_reward).
SELECT TIMESTAMPTZ '2026-06-20 00:00:00+00' AS change_date, l.referral_id, v.client_code, l.counterpart_name,
  l.event_type, CAST(2000 AS DECIMAL(19,2)) AS amount, l.customer_id, l.status
FROM (
  SELECT r.id AS referral_id, i.customer_id AS customer_id,
    e.last_name || ' ' || e.first_name || ' ' || e.middle_name AS counterpart_name, 'agent_reward' AS event_type,
    CAST(CASE WHEN r.delivery IS NULL THEN 2 WHEN r.delivery THEN 3 ELSE 0 END AS SMALLINT) AS status
  FROM referral_invites r JOIN bank_customers i ON i.person_id = r.inviter_person_id
  JOIN bank_customers e ON e.person_id = r.invitee_person_id
  WHERE r.partner_type = 'agent_remote'
  UNION ALL
  SELECT r.id, e.customer_id,
    i.last_name || ' ' || i.first_name || ' ' || i.middle_name, 'first_reward',
    CAST(CASE WHEN r.delivery IS NULL THEN 2 WHEN r.delivery THEN 3 ELSE 0 END AS SMALLINT)
  FROM referral_invites r JOIN bank_customers i ON i.person_id = r.inviter_person_id
  JOIN bank_customers e ON e.person_id = r.invitee_person_id
  WHERE r.partner_type = 'agent_remote'
) l JOIN client_version_on_date v ON v.customer_id = l.customer_id
