SELECT region_schema, id, gym_status AS status, gym_affiliate AS gym, gym_affiliate_location AS location
FROM profile_clean
