SELECT c.region_schema, c._id AS id, c.code, c.name, c.active, c.used, coalesce(c.used > 0, false) AS is_used,
       t.code IS NOT NULL AS is_tracked, t.category, c.couponSeriesId AS coupon_series_id, c.reason
FROM coupon_cand c LEFT JOIN tracked t ON t.region_schema = c.region_schema AND t.code = c.code
WHERE c.reason IS NOT NULL
