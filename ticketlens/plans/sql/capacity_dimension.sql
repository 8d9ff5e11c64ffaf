SELECT region_schema, ticket_group, event_day, capacity, sort_order::INT AS sort_order FROM capacity
