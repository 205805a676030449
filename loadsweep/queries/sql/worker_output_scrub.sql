SELECT worker_id, worker_role, line_no,
       if(is_timeout, format('Filtered {} TimeoutExceptions.', timeouts), message) AS message, is_timeout AS is_marker
FROM (
    SELECT *, (worker_role = 'producer' AND contains(message, 'TimeoutException')) IS TRUE AS is_timeout,
           count(*) FILTER (is_timeout) OVER (PARTITION BY worker_id ORDER BY line_no) AS timeouts
    FROM (SELECT DISTINCT * FROM console_lines)
)
WHERE NOT is_timeout OR timeouts % 100000 = 0
