WITH requests AS (
    SELECT DISTINCT request_id, library_id, floor(epoch(requested_at::TIME)) AS asked
    FROM loan_requests JOIN book_instances USING (instance_id)
)
SELECT library_id,
       count(request_id) AS request_count,
       count(request_id) FILTER (
           CASE WHEN end_time < start_time THEN asked >= end_time AND asked < start_time
                ELSE asked >= end_time OR asked < start_time END
       ) AS outside_count,
       outside_count / nullif(request_count, 0) AS outside_share
FROM libraries LEFT JOIN requests USING (library_id)
GROUP BY library_id
