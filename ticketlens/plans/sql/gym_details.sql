SELECT p.region_schema, p.is_gym_affiliate, p.gym_affiliate, p.gym_affiliate_location, p.country,
       p.is_gym_affiliate AS membership_type, coalesce(p.gym_affiliate, 'Not Specified') AS gym,
       coalesce(c.country, p.gym_affiliate_location, p.country, 'Not Specified') AS location,
       count(*)::BIGINT AS count
FROM profile_clean p LEFT JOIN countries c ON c.code = coalesce(p.gym_affiliate_location, p.country)
WHERE p.is_gym_affiliate IS NOT NULL
GROUP BY ALL
