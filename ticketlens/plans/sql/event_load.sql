SELECT region_schema, _id AS id, name, sellerId AS seller_id, locationName AS location_name, timezone,
       timezone('UTC', try_cast("start" AS TIMESTAMPTZ)) AS start_date,
       timezone('UTC', try_cast("end" AS TIMESTAMPTZ)) AS end_date,
       timezone('UTC', try_cast(sellStart AS TIMESTAMPTZ)) AS sell_start,
       timezone('UTC', try_cast(sellEnd AS TIMESTAMPTZ)) AS sell_end,
       cartAutomationRules AS cart_automation_rules, groups,
       list_transform(tickets, lambda t: {'id': t._id, 'name': t.name}) AS tickets
FROM ev
