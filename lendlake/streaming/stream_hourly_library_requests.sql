SELECT library_id,
       date_trunc('hour', requested_at) AS hour_start,
       count(DISTINCT request_id) AS request_count,
       count(DISTINCT user_id) AS member_count
FROM loan_requests
LEFT JOIN (FROM book_instances JOIN libraries USING (library_id)) USING (instance_id)
GROUP BY ALL
