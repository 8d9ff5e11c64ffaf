SELECT * FROM (
    SELECT region_schema, id, ticket_name, barcode, transaction_id, status,
           row_number() OVER (PARTITION BY region_schema ORDER BY id)::INT AS rank
    FROM tickets
    WHERE contains(lower(barcode), 'mail.example') OR contains(lower(transaction_id), 'mail.example')
       OR contains(lower(form['email']), 'mail.example'))
WHERE rank <= 5
