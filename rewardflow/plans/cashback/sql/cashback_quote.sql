SELECT request_id, client_code, programme, cashback_amount, cashback_percent, outcome FROM quote_full
