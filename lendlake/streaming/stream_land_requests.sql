SELECT DISTINCT request_id, requested_at, instance_id, user_id, loan_date, due_date
FROM loan_requests
WHERE due_date >= loan_date
