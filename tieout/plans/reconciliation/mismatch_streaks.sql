-- uses: compared_totals
WITH failing AS (
    SELECT DISTINCT practitioner, period, period[:4]::INTEGER * 12 + period[6:]::INTEGER AS month
    FROM compared_totals
    WHERE match_status = 'Mismatch'
)
SELECT practitioner, min(period) AS first_period, max(period) AS last_period,
       count(*)::INTEGER AS months
FROM (SELECT *, month - row_number() OVER (PARTITION BY practitioner ORDER BY month) AS streak
      FROM failing)
GROUP BY practitioner, streak
HAVING count(*) >= 2
