WITH p(phrase, need_members, need_males, need_females) AS (VALUES ('MIXED RELAY', 3, 2, 2), ('MIXED DOUBLES', 1, 1, 1)),
g AS (
    SELECT a.region_schema, a.transaction_id, p.phrase,
           coalesce(count_if(a.role = 'MEMBER'), 0)::BIGINT AS members, coalesce(count_if(a.gender = 'Male'), 0)::BIGINT AS males,
           coalesce(count_if(a.gender = 'Female'), 0)::BIGINT AS females,
           any_value(need_members) AS nm, any_value(need_males) AS nml, any_value(need_females) AS nf
    FROM athletes a JOIN p ON contains(a.ticket_name, p.phrase)
    WHERE a.transaction_id IS NOT NULL AND NOT regexp_matches(a.transaction_id, '^\s*$')
    GROUP BY ALL
)
SELECT region_schema, transaction_id, phrase, members, males, females, members <> nm AS wrong_members,
       (males <> nml OR females <> nf) AS wrong_ratio
FROM g
