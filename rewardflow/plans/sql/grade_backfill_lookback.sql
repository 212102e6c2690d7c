SELECT * FROM grade_reward_rows
WHERE action_ts >= TIMESTAMPTZ '2026-06-18 00:00:00+00' AND action_ts < TIMESTAMPTZ '2026-06-20 09:30:00+00'
