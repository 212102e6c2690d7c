SELECT * FROM grade_reward_rows WHERE lower(event_id) > '019eaed4-2800-7000-8000-000000000000'
