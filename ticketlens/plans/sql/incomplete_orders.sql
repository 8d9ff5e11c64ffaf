WITH people AS (
    SELECT a.*, t.status, lower(regexp_replace(t.form['email'], '^\s+|\s+$', '', 'g')) AS email
    FROM athletes a JOIN tickets t ON t.region_schema = a.region_schema AND t.id = a.id
    WHERE NOT regexp_matches(a.transaction_id, '^\s*$')
),
built AS (
    SELECT region_schema, transaction_id, 1 AS places, CASE WHEN member_id IS NULL THEN [] ELSE [member_id] END AS taken FROM pairs
    UNION ALL
    SELECT region_schema, transaction_id, 3, member_ids FROM relays
),
lacking AS (SELECT region_schema, transaction_id, sum(places - len(taken)) AS n FROM built GROUP BY ALL),
taken AS (SELECT region_schema, unnest(taken) AS id FROM built),
orders AS (
    SELECT p.region_schema, p.transaction_id, count(*) AS athletes,
           coalesce(any_value(l.n), 0)::BIGINT AS missing_members,
           count(*) FILTER (WHERE p.role = 'MEMBER' AND p.division_category <> 'single' AND k.id IS NULL) AS spare_members,
           count(*) FILTER (WHERE coalesce(p.age, 0) = 0) AS missing_ages,
           count(*) FILTER (WHERE p.status = 'DETAILSREQUIRED') AS open_details,
           coalesce(list_sort(list(DISTINCT p.email) FILTER (WHERE contains(p.email, '@'))), []) AS contacts
    FROM people p
    LEFT JOIN lacking l ON l.region_schema = p.region_schema AND l.transaction_id = p.transaction_id
    LEFT JOIN taken k ON k.region_schema = p.region_schema AND k.id = p.id
    GROUP BY p.region_schema, p.transaction_id
)
SELECT * FROM orders WHERE missing_members + spare_members + missing_ages + open_details > 0
