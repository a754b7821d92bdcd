-- uses: typed_lines
WITH centred AS (
    SELECT practitioner, period, payments::DOUBLE AS x,
           x - avg(payments) OVER (PARTITION BY practitioner, period) AS deviation
    FROM typed_lines
    WHERE source_system = 'a' AND period IS NOT NULL
), reduced AS (
    SELECT practitioner, period,
           count(x) AS n,
           median(x) AS payments_median,
           var_samp(x) AS payments_var,
           stddev_samp(x) AS payments_std,
           stddev_samp(x) / sqrt(n) AS payments_sem,
           CASE WHEN n < 3 THEN NULL
                WHEN min(x) = max(x) THEN 0
                ELSE avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2)
           END AS payments_skew,
           CASE WHEN n = 0 THEN 1 WHEN bool_or(x = 0) THEN 0 ELSE product(x) END AS payments_prod
    FROM centred
    GROUP BY practitioner, period
)
SELECT * REPLACE (if(abs(payments_skew) < 1e-6, 0, payments_skew) AS payments_skew) FROM reduced
