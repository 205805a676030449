SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS line_count,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM (SELECT DISTINCT * FROM console_lines)
WHERE contains(message, 'TimeoutException') OR contains(message, 'error')
GROUP BY pattern
QUALIFY line_count * 1000 >= total_lines
