SELECT TIMESTAMPTZ '2026-06-20 00:00:00+00' AS change_date, event_uuid AS event_id,
  TRY_CAST(date_action AS TIMESTAMPTZ) AS action_ts, TRY_CAST(event_date AS DATE) AS event_date, subject_id, subject_title,
  old_mark, new_mark, data_type_changed AS kind, entity_type, action_type AS action, entity_id, student_iin AS student_id,
  TRY_CAST(created_at AS TIMESTAMPTZ) AS created_at, TRY_CAST(updated_at AS TIMESTAMPTZ) AS updated_at,
  amount, is_return, 3 AS status, 1 AS is_transaction, mark_max
FROM grade_marks_full WHERE reason IS NULL
