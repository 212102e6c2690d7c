SELECT r.* FROM grade_reward_rows r
WHERE r.action_ts >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND r.student_id IN (
    SELECT student_iin FROM eligible_grade_events WHERE student_iin IS NOT NULL
    GROUP BY student_iin ORDER BY count(*) DESC, student_iin LIMIT 3)
