SELECT region, value AS price_tier FROM cfg_ok
WHERE param = 'price_tier' AND (value IS NULL OR value NOT IN ('EB', 'L1', 'L2', 'L3', 'L4'))
