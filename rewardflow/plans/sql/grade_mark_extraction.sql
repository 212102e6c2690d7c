SELECT event_uuid, new_mark, old_mark, mark_max, error FROM grade_marks_full
