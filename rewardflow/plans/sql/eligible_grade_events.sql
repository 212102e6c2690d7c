SELECT * FROM grade_events
WHERE data_type_changed IN ('student_mark_formatted_score', 'student_mark_sor', 'student_mark_soch', 'attestation_quarter', 'final_score')
  AND entity_type IN ('attestation', 'student_mark', 'final_score')
  AND action_type IN ('created', 'updated', 'deleted')
