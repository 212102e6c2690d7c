SELECT event_uuid, reason FROM grade_marks_full WHERE reason IS NOT NULL
