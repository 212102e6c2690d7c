SELECT request_id, route FROM screened_requests
