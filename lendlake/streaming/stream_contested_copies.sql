WITH requests AS (SELECT DISTINCT *, epoch_us(requested_at) AS micros FROM loan_requests)
SELECT one.request_id AS first_request_id,
       other.request_id AS second_request_id,
       instance_id,
       ((other.micros - one.micros) // 1000000)::INTEGER AS gap_seconds
FROM requests one JOIN requests other USING (instance_id)
WHERE one.user_id <> other.user_id
  AND (one.micros, one.request_id) < (other.micros, other.request_id)
  AND other.requested_at <= one.requested_at + INTERVAL 10 MINUTE
