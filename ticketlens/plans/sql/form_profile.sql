WITH lines AS (
    SELECT regexp_extract(key, '^EVENT_CONFIGS__(.+?)__field_(.+)$', 1) AS region_schema,
           lower(regexp_extract(key, '^EVENT_CONFIGS__(.+?)__field_(.+)$', 2)) AS name, value, position
    FROM field_settings
),
mapped AS (
    SELECT region_schema, form_key, list_sort(list(name)) AS names
    FROM (SELECT region_schema, name, value AS form_key FROM lines WHERE region_schema <> ''
          QUALIFY row_number() OVER (PARTITION BY region_schema, name ORDER BY position DESC) = 1)
    WHERE NOT regexp_matches(form_key, '^\s*$') GROUP BY ALL
),
sold AS (SELECT region_schema, count(*) AS n FROM tickets GROUP BY ALL),
items AS (SELECT region_schema, id, unnest(map_entries(form)) AS e FROM tickets),
answers AS (
    SELECT region_schema, e.key AS form_key, nullif(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '') AS answer, count(*) AS n
    FROM items GROUP BY ALL
),
keys AS (SELECT region_schema, form_key FROM answers UNION SELECT region_schema, form_key FROM mapped),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_schema, form_key ORDER BY n DESC, answer) AS place
    FROM answers WHERE answer IS NOT NULL
)
SELECT k.region_schema, k.form_key, any_value(s.n) AS tickets, coalesce(sum(r.n), 0)::BIGINT AS answered,
       count(r.answer) AS distinct_answers, max(r.answer) FILTER (WHERE place = 1) AS top_answer,
       coalesce(max(r.n), 0) AS top_count, coalesce(any_value(m.names), []) AS mapped_columns
FROM keys k JOIN sold s USING (region_schema)
LEFT JOIN ranked r ON r.region_schema = k.region_schema AND r.form_key = k.form_key
LEFT JOIN mapped m ON m.region_schema = k.region_schema AND m.form_key = k.form_key
GROUP BY k.region_schema, k.form_key
