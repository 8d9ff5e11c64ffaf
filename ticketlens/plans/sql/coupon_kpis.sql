SELECT s.region_schema, count(*)::BIGINT AS series, sum(tracked_codes)::BIGINT AS tracked,
       sum(tracked_used_codes)::BIGINT AS tracked_used, sum(tracked_unused_codes)::BIGINT AS tracked_unused,
       CASE WHEN sum(tracked_codes) > 0 THEN 100.0 * sum(tracked_used_codes) / sum(tracked_codes) END AS usage_rate,
       (SELECT count(*) FROM untracked u WHERE u.region_schema = s.region_schema)::BIGINT AS untracked_used
FROM series_summary s GROUP BY s.region_schema
