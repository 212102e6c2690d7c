SELECT request_id, unknown_partner, denied_product, denied_mcc, bad_params, denied FROM screened_requests
