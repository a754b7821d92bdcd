-- uses: typed_lines
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY practitioner ORDER BY received_at)
                  + INTERVAL 30 MINUTE AS is_new
    FROM typed_lines
    WHERE source_system = 'a'
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY practitioner ORDER BY received_at) AS session
    FROM paused
)
SELECT practitioner, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS lines, min(period) AS first_period, max(period) AS last_period,
       coalesce(sum(charges) FILTER (period IS NOT NULL), 0)::DECIMAL(28, 4) AS charges
FROM numbered
GROUP BY practitioner, session
