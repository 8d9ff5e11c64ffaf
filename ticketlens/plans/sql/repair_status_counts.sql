SELECT update_status, count(*)::BIGINT AS tickets FROM ledger GROUP BY ALL
