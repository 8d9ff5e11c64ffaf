SELECT * FROM (
    SELECT region_schema, id, ticket_name, barcode, transaction_id, status,
           row_number() OVER (PARTITION BY region_schema ORDER BY id)::INT AS rank
    FROM tickets
    WHERE contains(lower(barcode), '7') OR contains(lower(transaction_id), '7') OR contains(lower(form['email']), '7'))
WHERE rank <= 5
