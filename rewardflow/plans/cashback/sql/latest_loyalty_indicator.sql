SELECT i.*
FROM loyalty_indicators i
JOIN (SELECT person_id, max(report_date) AS newest FROM loyalty_indicators
      WHERE person_id IS NOT NULL AND report_date IS NOT NULL GROUP BY person_id) m
  ON i.person_id = m.person_id AND i.report_date = m.newest
