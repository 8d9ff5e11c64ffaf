SELECT region_schema, id, code, name, active, used, is_used, is_tracked, category, coupon_series_id FROM coupons
