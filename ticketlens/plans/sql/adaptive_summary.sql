SELECT region_schema,
       CASE WHEN ticket_name LIKE '%ADAPTIVE WOMEN%' THEN 'Adaptive Women'
            WHEN ticket_name LIKE '%ADAPTIVE MEN%' THEN 'Adaptive Men' END AS ticket_group,
       sum(total_count)::BIGINT AS total
FROM summary WHERE ticket_name LIKE '%ADAPTIVE%' GROUP BY ALL
