SELECT a.region_schema, a.id, a.ticket_name, a.division, a.day, a.role, a.age, t.status,
       CASE WHEN contains(t.form['email'], '@') THEN lower(regexp_replace(t.form['email'], '^\s+|\s+$', '', 'g')) END AS email
FROM athletes a JOIN tickets t ON t.region_schema = a.region_schema AND t.id = a.id
WHERE a.transaction_id IS NULL OR regexp_matches(a.transaction_id, '^\s*$')
