WITH m AS (
    SELECT region_schema, id, barcode, ticket_name, gender,
           CASE WHEN lower(ticket_name) LIKE '%thursday%' THEN 'THURSDAY'
                WHEN lower(ticket_name) LIKE '%friday%' THEN 'FRIDAY'
                WHEN lower(ticket_name) LIKE '%saturday%' THEN 'SATURDAY'
                WHEN lower(ticket_name) LIKE '%sunday%' THEN 'SUNDAY' ELSE 'NONE' END AS day
    FROM athletes
    WHERE ticket_name NOT LIKE '%MIXED%'
      AND ((gender = 'Male' AND ticket_name LIKE '%WOMEN%')
           OR (gender = 'Female' AND ticket_name LIKE '%MEN%' AND ticket_name NOT LIKE '%WOMEN%'))
)
SELECT *, count(*) OVER (PARTITION BY region_schema, ticket_name, gender)::BIGINT AS count FROM m
