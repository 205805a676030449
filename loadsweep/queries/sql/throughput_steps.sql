-- Works in thousandths of a MB, in which every step is a whole number.
SELECT request_id, step_no,
       10 * (step // 10000 + (step % 10000 > 5000 OR step % 20000 = 15000)::INT) AS step_mb
FROM (
    SELECT *, round(max_mb * 10)::BIGINT * 8 * step_no AS step
    FROM (SELECT *, unnest(range(1, 11))::INT AS step_no FROM capacity_estimate WHERE load_pct = 30)
)
