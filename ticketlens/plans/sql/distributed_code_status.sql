WITH r AS (
    SELECT c.region_schema, c.code, s.name AS series_name, c.category, c.used,
           CASE WHEN c.is_used THEN 'USED' ELSE 'UNUSED' END AS status
    FROM coupons c LEFT JOIN series s ON s.region_schema = c.region_schema AND s.id = c.coupon_series_id
    WHERE c.is_tracked
)
SELECT *, row_number() OVER (PARTITION BY region_schema
                             ORDER BY CASE status WHEN 'USED' THEN 0 ELSE 1 END,
                                      series_name COLLATE "C" NULLS LAST, code COLLATE "C" NULLS LAST)::INT AS rank
FROM r
