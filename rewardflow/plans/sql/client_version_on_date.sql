SELECT c.customer_id, c.person_id, v.client_id, v.dept_id, v.client_code
FROM (SELECT customer_id, person_id, unnest(client_versions) AS v FROM bank_customers) c,
  LATERAL (SELECT c.v.client_id AS client_id, c.v.dept_id AS dept_id, c.v.client_code AS client_code,
                  c.v.valid_from AS valid_from, c.v.valid_to AS valid_to, c.v.client_type AS client_type) v
WHERE v.client_type = '1' AND v.valid_from <= DATE '2026-06-20' AND DATE '2026-06-20' <= v.valid_to
