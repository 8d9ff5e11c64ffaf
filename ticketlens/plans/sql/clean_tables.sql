-- Clean tables derived from the raw input tables (DuckDB).
WITH
cfg AS (
    SELECT regexp_extract(key, '^EVENT_CONFIGS__(.+?)__(.+)$', 1) AS region,
           regexp_extract(key, '^EVENT_CONFIGS__(.+?)__(.+)$', 2) AS param,
           value
    FROM event_settings
),
cfg_ok AS (SELECT * FROM cfg WHERE region <> '' AND param <> ''),
ev_cfg AS (SELECT region AS region_schema, value AS configured_event_id FROM cfg_ok WHERE param = 'event_id'),
flags AS (
    SELECT region AS region_schema,
           coalesce(max(CASE WHEN param = 'by_day' THEN value END) = 'true', false) AS by_day,
           coalesce(max(CASE WHEN param = 'exclude_adaptive_sunday' THEN value END) = 'true', false) AS excl_sunday,
           coalesce(max(CASE WHEN param = 'locality' THEN value END), 'HK') AS locality
    FROM cfg_ok GROUP BY region
),
feed_keyed AS (
    SELECT f.*,
           coalesce(epoch_us(try_cast(updatedAt AS TIMESTAMPTZ)), -9223372036854775807) AS u_key
    FROM ticket_feed f
),
latest AS (
    SELECT * EXCLUDE (rn, u_key) FROM (
        SELECT *, row_number() OVER (PARTITION BY region_schema, _id
                                     ORDER BY u_key DESC, received_at DESC, page_no DESC,
                                              status DESC NULLS LAST, ticketName DESC NULLS LAST,
                                              eventId DESC NULLS LAST, transactionId DESC NULLS LAST,
                                              ticketTypeId DESC NULLS LAST, barcode DESC NULLS LAST,
                                              underShopId DESC NULLS LAST, createdAt DESC NULLS LAST,
                                              customerId DESC NULLS LAST, country DESC NULLS LAST,
                                              city DESC NULLS LAST, currency DESC NULLS LAST,
                                              coalesce(len(addOns), -1) DESC,
                                              coalesce(cardinality(extraFields), -1) DESC) AS rn
        FROM feed_keyed WHERE _id IS NOT NULL)
    WHERE rn = 1
),
verdict AS (
    SELECT l.*,
           CASE WHEN regexp_matches(l._id, '^\s*$') THEN 'missing_id'
                WHEN c.configured_event_id IS NULL OR l.eventId IS NULL
                     OR l.eventId <> c.configured_event_id THEN 'other_event'
                WHEN l.ticketName IS NULL OR regexp_matches(l.ticketName, '^\s*$') THEN 'no_name'
                WHEN l.status IS NULL OR l.status NOT IN ('VALID', 'DETAILSREQUIRED') THEN 'status'
           END AS reason
    FROM latest l LEFT JOIN ev_cfg c ON l.region_schema = c.region_schema
),
adm AS (SELECT * FROM verdict WHERE reason IS NULL),
tickets AS (
    SELECT region_schema, _id AS id, eventId AS event_id, transactionId AS transaction_id,
           ticketTypeId AS ticket_type_id, ticketName AS ticket_name, status,
           timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) AS created_at,
           timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) AS updated_at,
           coalesce(personalized, false) AS personalized, coalesce(expired, false) AS expired,
           (underShopId IS NOT NULL AND NOT regexp_matches(underShopId, '^\s*$')
            AND NOT (lower(ticketName) LIKE '%friend%' OR lower(ticketName) LIKE '%sportograf%'
                     OR lower(ticketName) LIKE '%transfer%' OR lower(ticketName) LIKE '%complimentary%')
            AND NOT (lower(ticketName) NOT LIKE '%double%' AND lower(ticketName) NOT LIKE '%relay%'
                     AND lower(ticketName) LIKE '%spectator%')) AS is_under_shop,
           barcode, customerId AS customer_id, currency, city, country,
           extraFields AS form, addOns, underShopId AS raw_shop_id
    FROM adm
),
ev AS (
    SELECT e.* FROM event_feed e
    JOIN ev_cfg c ON e.region_schema = c.region_schema AND e._id = c.configured_event_id
),
cat_items AS (
    SELECT region_schema, _id AS event_id, unnest(tickets) AS t, generate_subscripts(tickets, 1) AS pos FROM ev
),
catalog AS (
    SELECT region_schema, event_id, t._id AS ticket_type_id, arg_min(t.name, pos) AS ticket_name
    FROM cat_items GROUP BY ALL
),
counts AS (
    SELECT region_schema, event_id, ticket_type_id, count(*) AS total_count FROM tickets GROUP BY ALL
),
summary_named AS (
    SELECT c.region_schema, c.event_id, e.name AS event_name, c.ticket_type_id,
           coalesce(k.ticket_name, '') AS ticket_name, c.total_count
    FROM counts c
    LEFT JOIN catalog k ON c.region_schema = k.region_schema AND c.event_id = k.event_id
                        AND c.ticket_type_id = k.ticket_type_id
    LEFT JOIN ev e ON c.region_schema = e.region_schema AND c.event_id = e._id
),
summary AS (
    SELECT region_schema, event_id || '_' || ticket_type_id AS id, event_id, event_name, ticket_type_id, ticket_name,
           CASE WHEN lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
                     OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%' THEN 'extra'
                WHEN lower(ticket_name) LIKE '%double%' THEN 'double'
                WHEN lower(ticket_name) LIKE '%relay%' THEN 'relay'
                WHEN lower(ticket_name) LIKE '%spectator%' THEN 'spectator'
                ELSE 'single' END AS ticket_category,
           CASE WHEN lower(ticket_name) LIKE '%sunday%' THEN 'sunday'
                WHEN lower(ticket_name) LIKE '%saturday%' THEN 'saturday'
                WHEN lower(ticket_name) LIKE '%friday%' THEN 'friday'
                WHEN lower(ticket_name) LIKE '%thursday%' THEN 'thursday'
                ELSE 'saturday' END AS ticket_event_day,
           total_count
    FROM summary_named
),
capacity AS (
    SELECT region_schema, ticket_group, event_day, capacity, sort_order FROM (
        SELECT *, row_number() OVER (PARTITION BY region_schema, ticket_group, event_day ORDER BY position DESC) AS k
        FROM (
            SELECT region_schema, ticket_group,
                   CASE WHEN section = 'all' THEN 'ALL' ELSE upper(event_day) END AS event_day,
                   capacity, position,
                   row_number() OVER (PARTITION BY region_schema
                                      ORDER BY CASE WHEN section = 'all' THEN 0 ELSE 1 END, position, ticket_group)
                       AS sort_order
            FROM (SELECT DISTINCT * FROM capacity_settings)))
    WHERE k = 1
),
countries AS (
    SELECT c.code, c.country, coalesce(t.region, 'Other') AS region, coalesce(t.sub_region, 'Other') AS sub_region
    FROM (SELECT Code AS code, first(Country) AS country FROM country_codes GROUP BY Code) c
    LEFT JOIN (SELECT code, arg_min(region, position) AS region, arg_min(sub_region, position) AS sub_region
               FROM country_tree GROUP BY code) t ON c.code = t.code
),
grouped AS (
    SELECT s.*,
           CASE
               WHEN ticket_category = 'extra' THEN NULL
               WHEN n LIKE '%race womens corporate relay%' THEN 'RACE WOMENS CORPORATE RELAY'
               WHEN n LIKE '%race mens corporate relay%' THEN 'RACE MENS CORPORATE RELAY'
               WHEN n LIKE '%race mixed corporate relay%' THEN 'RACE MIXED CORPORATE RELAY'
               WHEN n LIKE '%race womens relay%' THEN 'RACE WOMENS RELAY'
               WHEN n LIKE '%race mens relay%' THEN 'RACE MENS RELAY'
               WHEN n LIKE '%race mixed relay%' THEN 'RACE MIXED RELAY'
               WHEN starts_with(n, 'race') AND (n LIKE '%race pro women%' OR n LIKE '%race women pro%')
                   THEN 'RACE PRO WOMEN'
               WHEN starts_with(n, 'race') AND (n LIKE '%race pro men%' OR n LIKE '%race men pro%')
                   THEN 'RACE PRO MEN'
               WHEN starts_with(n, 'race') AND (n LIKE '%race pro doubles women%' OR n LIKE '%race doubles women pro%')
                   THEN 'RACE PRO DOUBLES WOMEN'
               WHEN starts_with(n, 'race') AND (n LIKE '%race pro doubles men%' OR n LIKE '%race doubles men pro%')
                   THEN 'RACE PRO DOUBLES MEN'
               WHEN starts_with(n, 'race') AND ((starts_with(n, 'race men') AND NOT contains(substr(n, 9), 'relay'))
                                                OR n LIKE '%race adaptive men%') THEN 'RACE MEN with Adaptive'
               WHEN starts_with(n, 'race') AND ((starts_with(n, 'race women') AND NOT contains(substr(n, 11), 'relay'))
                                                OR n LIKE '%race adaptive women%') THEN 'RACE WOMEN with Adaptive'
               WHEN starts_with(n, 'race') AND n LIKE '%race doubles women%' THEN 'RACE DOUBLES WOMEN'
               WHEN starts_with(n, 'race') AND n LIKE '%race doubles men%' THEN 'RACE DOUBLES MEN'
               WHEN starts_with(n, 'race') AND n LIKE '%race doubles mixed%' THEN 'RACE DOUBLES MIXED'
               WHEN ticket_category = 'spectator' THEN 'SPECTATOR'
           END AS capacity_group
    FROM (SELECT *, lower(ticket_name) AS n FROM summary) s
),
series AS (SELECT region_schema, _id AS id, name, coalesce(active, true) AS active FROM coupon_series_feed),
tracked AS (
    SELECT region_schema, code,
           regexp_replace(regexp_replace(regexp_replace(cat, '[/\s]', '-', 'g'), '-+', '-', 'g'), '^-+|-+$', '', 'g')
               AS category
    FROM (SELECT region_schema, trim(Code) AS code, arg_max(Category, line_no) AS cat
          FROM distributed_codes WHERE trim(Code) <> '' GROUP BY ALL)
),
coupon_cand AS (
    SELECT c.*,
           CASE WHEN c.name IS NULL THEN 'null_name'
                WHEN NOT EXISTS (SELECT 1 FROM series s WHERE s.region_schema = c.region_schema
                                                          AND s.id = c.couponSeriesId) THEN 'unknown_series'
                WHEN c.code IS NOT NULL AND c._id > (SELECT min(d._id) FROM coupon_feed d
                                                     WHERE d.active AND d.region_schema = c.region_schema
                                                       AND d.code = c.code) THEN 'duplicate_code'
           END AS reason
    FROM coupon_feed c WHERE c.active
),
coupons AS (
    SELECT c.region_schema, c._id AS id, c.code, c.name, c.active, c.used, coalesce(c.used > 0, false) AS is_used,
           t.code IS NOT NULL AS is_tracked, t.category, c.couponSeriesId AS coupon_series_id
    FROM coupon_cand c LEFT JOIN tracked t ON t.region_schema = c.region_schema AND t.code = c.code
    WHERE c.reason IS NULL
),
series_summary AS (
    SELECT s.region_schema, s.region_schema || '_' || s.id AS id, s.id AS series_id, s.name AS series_name,
           count(c.id)::BIGINT AS total_codes, coalesce(count_if(c.is_used), 0)::BIGINT AS used_codes,
           (count(c.id) - coalesce(count_if(c.is_used), 0))::BIGINT AS unused_codes,
           coalesce(count_if(c.is_tracked), 0)::BIGINT AS tracked_codes,
           coalesce(count_if(c.is_tracked AND c.is_used), 0)::BIGINT AS tracked_used_codes,
           (coalesce(count_if(c.is_tracked), 0) - coalesce(count_if(c.is_tracked AND c.is_used), 0))::BIGINT AS tracked_unused_codes
    FROM series s LEFT JOIN coupons c ON c.region_schema = s.region_schema AND c.coupon_series_id = s.id
    GROUP BY ALL
),
untracked AS (
    SELECT c.region_schema, c.code, c.name, c.used, 'UNTRACKED_USED' AS status
    FROM coupons c WHERE c.is_used
      AND NOT EXISTS (SELECT 1 FROM tracked t WHERE t.region_schema = c.region_schema AND t.code = c.code)
),
ledger AS (
    SELECT ticket_id,
           arg_max_null(ticket_name, (attempted_at, attempt_id)) AS ticket_name,
           arg_max_null(CASE WHEN dry_run THEN 'dry_run' WHEN response_status = 200 THEN 'success' ELSE 'failed' END,
                   (attempted_at, attempt_id)) AS update_status,
           arg_max_null(error_message, (attempted_at, attempt_id)) AS error_message,
           arg_max_null(response_status, (attempted_at, attempt_id)) AS response_status,
           arg_max_null(response_body, (attempted_at, attempt_id)) AS response_body,
           count(*)::INT AS attempts,
           max(attempted_at) AS last_attempt_at,
           max(CASE WHEN NOT dry_run AND response_status = 200 THEN attempted_at END) AS last_success_at
    FROM (SELECT DISTINCT ON (attempt_id) * FROM repair_attempts)
    GROUP BY ticket_id
),
profile AS (
    SELECT region_schema, id,
           CASE WHEN lower(regexp_extract(form['gender'], '^\s*(\S+)', 1)) IN ('male', 'men') THEN 'Male'
                WHEN lower(regexp_extract(form['gender'], '^\s*(\S+)', 1)) IN ('female', 'woman', 'women') THEN 'Female'
           END AS gender,
           form['birth_date'] AS birthday,
           CASE WHEN regexp_matches(form['birth_date'], '^\d{4}-\d{1,2}-\d{1,2}$') THEN
                year(DATE '2024-05-01') - year(bd)
                - CASE WHEN 5 * 100 + 1 < month(bd) * 100 + day(bd) THEN 1 ELSE 0 END END::INT AS age,
           form['nationality'] AS nationality,
           form['region_of_residence'] AS region_of_residence,
           CASE lower(regexp_extract(form['returning_athlete'], '^\s*(\S+)', 1)) WHEN 'yes' THEN true
                WHEN 'no' THEN false END AS is_returning_athlete,
           CASE lower(regexp_extract(form['returning_athlete_city'], '^\s*(\S+)', 1)) WHEN 'yes' THEN true
                WHEN 'no' THEN false END AS is_returning_athlete_to_city,
           form['race_training_clubs'] AS is_gym_affiliate,
           CASE WHEN lower(form['race_training_clubs']) LIKE '%i''m a member of another%' THEN 'MEMBER_OTHER'
                WHEN lower(form['race_training_clubs']) LIKE '%i''m a member%' THEN 'MEMBER'
                WHEN lower(form['race_training_clubs']) LIKE '%i''m not a member%' THEN 'NOT_MEMBER' END AS gym_status,
           CASE WHEN lower(form['race_training_clubs']) LIKE '%i''m a member of another%'
                    THEN form['race_training_club_other_territory_name']
                WHEN lower(form['race_training_clubs']) LIKE '%i''m a member%'
                    THEN form['local_territory_training_club']
                WHEN lower(form['race_training_clubs']) LIKE '%i''m not a member%'
                    THEN form['gym_club_community'] END AS gym_raw,
           CASE WHEN lower(form['race_training_clubs']) LIKE '%i''m a member of another%' THEN form['region_training']
                WHEN lower(form['race_training_clubs']) LIKE '%i''m a member%' THEN form['local_territory_training']
           END AS gym_affiliate_location,
           country, barcode, transaction_id, event_id, ticket_type_id, form
    FROM (SELECT *, try_cast(printf('%04d-%02d-%02d',
                                    try_cast(regexp_extract(form['birth_date'], '^(\d{4})-', 1) AS INT),
                                    try_cast(regexp_extract(form['birth_date'], '^\d{4}-(\d{1,2})-', 1) AS INT),
                                    try_cast(regexp_extract(form['birth_date'], '-(\d{1,2})$', 1) AS INT)) AS DATE) AS bd
          FROM tickets)
),
profile_clean AS (
    SELECT p.*,
           CASE WHEN length(g) <= 1 OR lower(g) IN ('na', 'none', 'no', 'nil', 'other') THEN NULL ELSE g END
               AS gym_affiliate
    FROM (SELECT *, trim(regexp_replace(regexp_replace(gym_raw, '[^A-Za-z0-9\s]', '', 'g'), '\s+', ' ', 'g')) AS g
          FROM profile) p
),
athlete_types AS (
    SELECT region_schema, event_id, ticket_type_id, ticket_name, ticket_category, upper(ticket_event_day) AS day,
           CASE WHEN ticket_name LIKE '%ATHLETE 2%' OR ticket_name LIKE '%TEAM MEMBER%' THEN 'MEMBER' ELSE 'MAIN' END
               AS role,
           CASE WHEN b LIKE '%race womens corporate relay%' THEN 'RACE WOMENS CORPORATE RELAY'
                WHEN b LIKE '%race mens corporate relay%' THEN 'RACE MENS CORPORATE RELAY'
                WHEN b LIKE '%race mixed corporate relay%' THEN 'RACE MIXED CORPORATE RELAY'
                WHEN b LIKE '%race womens relay%' THEN 'RACE WOMENS RELAY'
                WHEN b LIKE '%race mens relay%' THEN 'RACE MENS RELAY'
                WHEN b LIKE '%race mixed relay%' THEN 'RACE MIXED RELAY'
                WHEN b LIKE '%race pro women%' OR b LIKE '%race women pro%' THEN 'RACE PRO WOMEN'
                WHEN b LIKE '%race pro men%' OR b LIKE '%race men pro%' THEN 'RACE PRO MEN'
                WHEN b LIKE '%race pro doubles women%' OR b LIKE '%race doubles women pro%' THEN 'RACE PRO DOUBLES WOMEN'
                WHEN b LIKE '%race pro doubles men%' OR b LIKE '%race doubles men pro%' THEN 'RACE PRO DOUBLES MEN'
                WHEN b = 'race men' THEN 'RACE MEN'
                WHEN b = 'race women' THEN 'RACE WOMEN'
                WHEN b LIKE '%race adaptive men%' OR b LIKE '%race men with adaptive%' THEN 'RACE ADAPTIVE MEN'
                WHEN b LIKE '%race adaptive women%' OR b LIKE '%race women with adaptive%' THEN 'RACE ADAPTIVE WOMEN'
                WHEN b LIKE '%race doubles women%' THEN 'RACE DOUBLES WOMEN'
                WHEN b LIKE '%race doubles men%' THEN 'RACE DOUBLES MEN'
                WHEN b LIKE '%race doubles mixed%' THEN 'RACE DOUBLES MIXED'
           END AS division
    FROM (SELECT *, lower(split_part(ticket_name, ' | ', 1)) AS b FROM summary)
    WHERE ticket_category IN ('single', 'double', 'relay')
),
athletes AS (
    SELECT t.region_schema, t.id, t.transaction_id, a.ticket_name, a.division,
           CASE WHEN a.division LIKE '%CORPORATE RELAY%' THEN 'corporate_relay'
                WHEN a.division LIKE '%RELAY%' THEN 'relay'
                WHEN a.division LIKE '%DOUBLES%' THEN 'double'
                WHEN a.division IS NOT NULL THEN 'single' END AS division_category,
           a.day, a.role, p.age, p.gender, t.barcode, a.ticket_category
    FROM tickets t
    JOIN athlete_types a ON a.region_schema = t.region_schema AND a.event_id = t.event_id
                         AND a.ticket_type_id = t.ticket_type_id
    JOIN profile p ON p.region_schema = t.region_schema AND p.id = t.id
),
seats AS (
    SELECT *, row_number() OVER (PARTITION BY region_schema, transaction_id, division, day, role
                                 ORDER BY ticket_name, id) AS seat
    FROM athletes
    WHERE division IS NOT NULL AND division_category <> 'single'
      AND transaction_id IS NOT NULL AND NOT regexp_matches(transaction_id, '^\s*$')
),
team_mains AS (
    SELECT a.region_schema, a.id, a.transaction_id, a.division, a.division_category, a.day, a.age, s.seat
    FROM athletes a LEFT JOIN seats s ON s.region_schema = a.region_schema AND s.id = a.id
    WHERE a.division IS NOT NULL AND a.division_category <> 'single' AND a.role = 'MAIN'
),
pairs AS (
    SELECT m.region_schema, m.transaction_id, m.division, m.day, m.id AS main_id, x.id AS member_id,
           CASE WHEN x.id IS NOT NULL AND m.age <> 0 AND x.age <> 0 AND m.seat IS NOT NULL
                THEN floor((m.age + x.age) / 2)::INT END AS avg_age,
           NOT (x.id IS NOT NULL AND coalesce(m.age <> 0, false) AND coalesce(x.age <> 0, false)
                AND m.seat IS NOT NULL) AS is_incomplete
    FROM team_mains m
    LEFT JOIN seats x ON x.role = 'MEMBER' AND x.region_schema = m.region_schema
                     AND x.transaction_id = m.transaction_id AND x.division = m.division AND x.day = m.day
                     AND x.seat = m.seat
    WHERE m.division_category = 'double'
),
teams AS (
    SELECT m.region_schema, m.transaction_id, m.division, m.division_category, m.day, m.id AS main_id,
           list(x.id ORDER BY x.seat) FILTER (WHERE x.id IS NOT NULL) AS member_ids,
           count(x.id) AS n, bool_and(coalesce(x.age <> 0, false)) AS ages_ok, sum(x.age) AS ages, m.age, m.seat
    FROM team_mains m
    LEFT JOIN seats x ON x.role = 'MEMBER' AND x.region_schema = m.region_schema
                     AND x.transaction_id = m.transaction_id AND x.division = m.division AND x.day = m.day
                     AND (x.seat - 1) // 3 + 1 = m.seat
    WHERE m.division_category IN ('relay', 'corporate_relay')
    GROUP BY m.region_schema, m.transaction_id, m.division, m.division_category, m.day, m.id, m.age, m.seat
),
relays AS (
    SELECT region_schema, transaction_id, division, division_category, day, main_id,
           coalesce(member_ids, []) AS member_ids,
           CASE WHEN n = 3 AND ages_ok AND age <> 0 AND seat IS NOT NULL THEN floor((age + ages) / 4)::INT END
               AS avg_age,
           NOT (n = 3 AND coalesce(ages_ok, false) AND coalesce(age <> 0, false) AND seat IS NOT NULL)
               AS is_incomplete
    FROM teams
),
entries AS (
    SELECT region_schema, id AS entry_id, transaction_id, division, division_category, day, 1 AS size,
           CASE WHEN age <> 0 AND transaction_id IS NOT NULL AND NOT regexp_matches(transaction_id, '^\s*$')
                THEN age END AS age,
           NOT coalesce(age <> 0 AND transaction_id IS NOT NULL AND NOT regexp_matches(transaction_id, '^\s*$'), false)
               AS is_incomplete
    FROM athletes WHERE division_category = 'single'
    UNION ALL
    SELECT region_schema, main_id, transaction_id, division, 'double', day, 2, avg_age, is_incomplete FROM pairs
    UNION ALL
    SELECT region_schema, main_id, transaction_id, division, division_category, day, 4, avg_age, is_incomplete
    FROM relays
),
bands(category, age_range, band_rank, lo, hi) AS (
    VALUES ('single', 'U24', 1, -1000, 24), ('single', '25-29', 2, 25, 29), ('single', '30-34', 3, 30, 34),
           ('single', '35-39', 4, 35, 39), ('single', '40-44', 5, 40, 44), ('single', '45-49', 6, 45, 49),
           ('single', '50-54', 7, 50, 54), ('single', '55-59', 8, 55, 59), ('single', '60-64', 9, 60, 64),
           ('single', '65-69', 10, 65, 69), ('single', '70+', 11, 70, 100000),
           ('double', 'U29', 1, -1000, 29), ('double', '30-39', 2, 30, 39), ('double', '40-49', 3, 40, 49),
           ('double', '50-59', 4, 50, 59), ('double', '60-69', 5, 60, 69), ('double', '70+', 6, 70, 100000),
           ('relay', 'U40', 1, -1000, 39), ('relay', '40+', 2, 40, 100000),
           ('corporate_relay', 'U40', 1, -1000, 39), ('corporate_relay', '40+', 2, 40, 100000)
),
groups_dd AS (
    SELECT region_schema, division, day, division_category AS ticket_category,
           sum(size) FILTER (WHERE is_incomplete) AS inc, sum(size) AS tot,
           count(DISTINCT transaction_id) FILTER (WHERE NOT is_incomplete AND transaction_id IS NOT NULL
                                                 AND NOT regexp_matches(transaction_id, '^\s*$')) AS complete_orders,
           count(DISTINCT transaction_id) FILTER (WHERE is_incomplete AND transaction_id IS NOT NULL
                                                 AND NOT regexp_matches(transaction_id, '^\s*$')) AS incomplete_orders
    FROM entries GROUP BY ALL
),
age_groups AS (
    SELECT g.region_schema, g.division, g.day, b.age_range,
           (SELECT coalesce(sum(e.size), 0) FROM entries e
            WHERE e.region_schema = g.region_schema AND e.division = g.division AND e.day = g.day
              AND NOT e.is_incomplete AND e.age BETWEEN b.lo AND b.hi)::BIGINT AS count,
           g.ticket_category, g.complete_orders::BIGINT AS complete_orders,
           g.incomplete_orders::BIGINT AS incomplete_orders
    FROM groups_dd g JOIN bands b ON b.category = g.ticket_category
    UNION ALL
    SELECT region_schema, division, day, 'Incomplete', coalesce(inc, 0)::BIGINT, ticket_category,
           complete_orders::BIGINT, incomplete_orders::BIGINT FROM groups_dd
    UNION ALL
    SELECT region_schema, division, day, 'Total', tot::BIGINT, ticket_category,
           complete_orders::BIGINT, incomplete_orders::BIGINT FROM groups_dd
),
shop_items AS (
    SELECT region_schema, _id AS event_id, unnest(underShops) AS s, generate_subscripts(underShops, 1) AS pos FROM ev
),
shops AS (
    SELECT region_schema, event_id, s._id AS shop_id,
           arg_min(trim(regexp_replace(s.name, '\s+', ' ', 'g')), pos) AS shop_name,
           arg_min(s.tickets, pos) AS tickets
    FROM shop_items
    WHERE coalesce(s.active, false) AND s._id IS NOT NULL AND NOT regexp_matches(s._id, '^\s*$')
      AND regexp_matches(upper(regexp_replace(s.name, '\s+', ' ', 'g')), 'PARTNERSHIP[-_\s]*ACCESS')
      AND NOT contains(upper(regexp_replace(s.name, '\s+', ' ', 'g')), 'DEPRECATED')
    GROUP BY ALL
),
alloc_items AS (
    SELECT region_schema, event_id, shop_id, unnest(tickets) AS t, generate_subscripts(tickets, 1) AS pos FROM shops
),
allocations AS (
    SELECT region_schema, event_id, shop_id, t.baseTicket AS ticket_type_id,
           arg_max(coalesce(t.amount, 0), pos) AS volume
    FROM alloc_items
    WHERE coalesce(t.active, false) AND t.baseTicket IS NOT NULL AND NOT regexp_matches(t.baseTicket, '^\s*$')
    GROUP BY ALL
),
shop_sold AS (
    SELECT t.region_schema, t.event_id, t.ticket_type_id, t.raw_shop_id AS under_shop_id, count(*) AS ticket_count,
           min(t.ticket_name) AS min_name
    FROM tickets t JOIN shops s ON s.region_schema = t.region_schema AND s.event_id = t.event_id
                               AND s.shop_id = t.raw_shop_id
    WHERE t.is_under_shop
    GROUP BY ALL
),
shop_summary AS (
    SELECT x.region_schema, x.event_id || '_' || x.ticket_type_id || '_' || x.under_shop_id AS id, x.event_id,
           x.ticket_type_id, x.under_shop_id, coalesce(k.ticket_name, x.min_name) AS ticket_name,
           'partneraccess' AS shop_category, x.ticket_count::BIGINT AS ticket_count,
           coalesce(a.volume, 0)::INT AS ticket_volume
    FROM shop_sold x
    LEFT JOIN catalog k ON k.region_schema = x.region_schema AND k.event_id = x.event_id
                        AND k.ticket_type_id = x.ticket_type_id
    LEFT JOIN allocations a ON a.region_schema = x.region_schema AND a.event_id = x.event_id
                            AND a.shop_id = x.under_shop_id AND a.ticket_type_id = x.ticket_type_id
),
shop_summary_named AS (
    SELECT *,
           CASE WHEN lower(ticket_name) LIKE '%friend%' OR lower(ticket_name) LIKE '%sportograf%'
                     OR lower(ticket_name) LIKE '%transfer%' OR lower(ticket_name) LIKE '%complimentary%' THEN 'extra'
                WHEN lower(ticket_name) LIKE '%double%' THEN 'double'
                WHEN lower(ticket_name) LIKE '%relay%' THEN 'relay'
                WHEN lower(ticket_name) LIKE '%spectator%' THEN 'spectator'
                ELSE 'single' END AS ticket_category,
           CASE WHEN lower(ticket_name) LIKE '%sunday%' THEN 'sunday'
                WHEN lower(ticket_name) LIKE '%saturday%' THEN 'saturday'
                WHEN lower(ticket_name) LIKE '%friday%' THEN 'friday'
                WHEN lower(ticket_name) LIKE '%thursday%' THEN 'thursday'
                ELSE 'saturday' END AS ticket_event_day,
           lower(ticket_name) AS n
    FROM shop_summary
),
shop_grouped AS (
    SELECT *,
           CASE
               WHEN ticket_category = 'extra' THEN NULL
               WHEN n LIKE '%race womens corporate relay%' THEN 'RACE WOMENS CORPORATE RELAY'
               WHEN n LIKE '%race mens corporate relay%' THEN 'RACE MENS CORPORATE RELAY'
               WHEN n LIKE '%race mixed corporate relay%' THEN 'RACE MIXED CORPORATE RELAY'
               WHEN n LIKE '%race womens relay%' THEN 'RACE WOMENS RELAY'
               WHEN n LIKE '%race mens relay%' THEN 'RACE MENS RELAY'
               WHEN n LIKE '%race mixed relay%' THEN 'RACE MIXED RELAY'
               WHEN n LIKE '%relay%' OR NOT starts_with(n, 'race') THEN NULL
               WHEN n LIKE '%race pro women%' OR n LIKE '%race women pro%' THEN 'RACE PRO WOMEN'
               WHEN n LIKE '%race pro men%' OR n LIKE '%race men pro%' THEN 'RACE PRO MEN'
               WHEN n LIKE '%race pro doubles women%' OR n LIKE '%race doubles women pro%' THEN 'RACE PRO DOUBLES WOMEN'
               WHEN n LIKE '%race pro doubles men%' OR n LIKE '%race doubles men pro%' THEN 'RACE PRO DOUBLES MEN'
               WHEN starts_with(n, 'race men') OR n LIKE '%race adaptive men%' THEN 'RACE MEN with Adaptive'
               WHEN starts_with(n, 'race women') OR n LIKE '%race adaptive women%' THEN 'RACE WOMEN with Adaptive'
               WHEN n LIKE '%race doubles women%' THEN 'RACE DOUBLES WOMEN'
               WHEN n LIKE '%race doubles men%' THEN 'RACE DOUBLES MEN'
               WHEN n LIKE '%race doubles mixed%' THEN 'RACE DOUBLES MIXED'
           END AS grp
    FROM shop_summary_named WHERE ticket_category <> 'spectator'
)
