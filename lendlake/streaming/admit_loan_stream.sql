WITH members AS (
    SELECT user_id,
           count(*) AS requests,
           count(*) FILTER (
               due_date >= loan_date
               AND (instance_id IS NULL OR instance_id IN (SELECT instance_id FROM book_instances))
               AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users))
           ) AS valid
    FROM (SELECT DISTINCT * FROM loan_requests)
    GROUP BY user_id
), quotas AS (
    SELECT *,
           greatest(3 - (SELECT count(*) FROM book_loans WHERE user_id = members.user_id), 0) quota
    FROM members
)
SELECT user_id,
       CASE WHEN user_id IS NULL THEN valid ELSE least(valid, quota) END AS accepted_count,
       valid - accepted_count AS over_limit_count,
       requests - valid AS invalid_count
FROM quotas
