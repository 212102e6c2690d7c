SELECT * FROM paid_referral_history
UNION
SELECT * FROM pending_activation_rewards
UNION
SELECT * FROM pending_invite_rewards
UNION
SELECT * FROM partner_referral_history
