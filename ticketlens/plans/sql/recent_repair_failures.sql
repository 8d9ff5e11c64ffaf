SELECT ticket_id, ticket_name, error_message, response_status, last_attempt_at,
       row_number() OVER (ORDER BY last_attempt_at DESC, ticket_id COLLATE "C")::INT AS rank
FROM ledger WHERE update_status = 'failed'
ORDER BY last_attempt_at DESC, ticket_id COLLATE "C" LIMIT 10
