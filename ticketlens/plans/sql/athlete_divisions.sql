SELECT region_schema, id, transaction_id, ticket_name, division, division_category, day, role, age FROM athletes
