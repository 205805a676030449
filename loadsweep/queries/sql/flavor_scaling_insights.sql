SELECT campaign_id, lag(flavor) OVER by_size AS from_flavor, flavor AS to_flavor,
       max_throughput / lag(max_throughput) OVER by_size AS scaling_factor,
       printf('%s is %.2fx faster than %s', to_flavor, scaling_factor, from_flavor) AS description
FROM flavor_comparison
WINDOW by_size AS (PARTITION BY campaign_id ORDER BY size_factor)
QUALIFY lag(max_throughput) OVER by_size > 0
