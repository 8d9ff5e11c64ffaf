SELECT region_schema, is_gym_affiliate AS membership_type, count(*)::BIGINT AS total
FROM profile WHERE is_gym_affiliate IS NOT NULL GROUP BY ALL
