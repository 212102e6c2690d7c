-- Eligible events with marks read from the images, the error, the booking reason and reward amounts.
SELECT z.*,
  CASE WHEN z.error IS NOT NULL THEN z.error WHEN z.student_iin IS NULL THEN 'missing_student'
       WHEN z.copy_no > 1 THEN 'duplicate' END AS reason,
  CASE WHEN z.action_type = 'deleted' THEN z.tariff WHEN z.qualifies THEN z.tariff
       WHEN z.action_type = 'updated' THEN z.tariff ELSE 0 END AS amount,
  CASE WHEN z.action_type = 'deleted' THEN 1 WHEN z.qualifies THEN 0
       WHEN z.action_type = 'updated' THEN 1 ELSE 0 END AS is_return
FROM (
  SELECT y.*,
    CASE y.data_type_changed WHEN 'student_mark_formatted_score' THEN 100 WHEN 'student_mark_sor' THEN 200
      WHEN 'student_mark_soch' THEN 200 ELSE 300 END AS tariff,
    COALESCE(CASE WHEN y.data_type_changed = 'student_mark_formatted_score' THEN y.new_mark = 10
      WHEN y.data_type_changed IN ('student_mark_sor', 'student_mark_soch') THEN y.mark_max IS NOT NULL AND y.new_mark * 100 >= 85 * y.mark_max
      ELSE y.new_mark = 5 END, false) AS qualifies,
    row_number() OVER (PARTITION BY y.event_uuid) AS copy_no
  FROM (
    SELECT x.* EXCLUDE (new_mark0, old_mark0),
      CASE WHEN x.error IS NULL THEN x.new_mark0 END AS new_mark,
      CASE WHEN x.error IS NULL THEN x.old_mark0 END AS old_mark
    FROM (
      SELECT w.*,
        CASE WHEN NOT w.new_ok OR NOT w.old_ok THEN 'bad_mark'
             WHEN w.data_type_changed IN ('student_mark_sor', 'student_mark_soch') AND w.action_type IN ('created', 'updated')
                  AND w.max_raw IS NOT NULL
                  AND NOT (regexp_full_match(w.max_raw, ' *[0-9]*[1-9][0-9]* *') AND w.mark_max IS NOT NULL) THEN 'bad_max' END AS error
      FROM (
        SELECT v.*,
          CASE WHEN v.new_raw IS NULL OR v.new_raw IN ('unattestated', 'exemption', 'notstudy', 'not_certified') THEN 0
               ELSE TRY_CAST(trim(v.new_raw) AS INTEGER) END AS new_mark0,
          CASE WHEN v.old_raw IS NULL OR v.old_raw IN ('unattestated', 'exemption', 'notstudy', 'not_certified') THEN 1
               ELSE TRY_CAST(trim(v.old_raw) AS INTEGER) END AS old_mark0,
          v.new_raw IS NULL OR v.new_raw IN ('unattestated', 'exemption', 'notstudy', 'not_certified')
            OR (regexp_full_match(v.new_raw, ' *-?[0-9]+ *') AND TRY_CAST(trim(v.new_raw) AS INTEGER) IS NOT NULL) AS new_ok,
          v.old_raw IS NULL OR v.old_raw IN ('unattestated', 'exemption', 'notstudy', 'not_certified')
            OR (regexp_full_match(v.old_raw, ' *-?[0-9]+ *') AND TRY_CAST(trim(v.old_raw) AS INTEGER) IS NOT NULL) AS old_ok,
          CASE WHEN regexp_full_match(v.max_raw, ' *-?[0-9]+ *') THEN TRY_CAST(trim(v.max_raw) AS INTEGER) END AS mark_max
        FROM (
          SELECT e.*,
            CASE WHEN e.data_type_changed = 'final_score' THEN e.new_value['year_score'] ELSE e.new_value['mark'] END AS new_raw,
            CASE WHEN e.data_type_changed = 'final_score' THEN e.old_value['year_score'] ELSE e.old_value['mark'] END AS old_raw,
            CASE WHEN e.entity_type = 'student_mark' THEN e.new_value['markMax']
                 WHEN e.entity_type = 'final_score' THEN e.new_value['recommended_year_score'] END AS max_raw
          FROM eligible_grade_events e
        ) v
      ) w
    ) x
  ) y
) z
