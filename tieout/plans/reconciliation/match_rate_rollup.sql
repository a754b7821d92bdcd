-- uses: compared_totals
SELECT coalesce(compared.source_system, 'ALL') AS source_system,
       coalesce(compared.period, 'ALL') AS period,
       count(*) AS report_rows,
       count(*) - count(matchkey) AS no_entry,
       count(*) FILTER (diff_charges = 0 AND diff_payments = 0 AND diff_adjustments = 0)
           AS exact_matches,
       count(*) FILTER (match_status = 'Match') AS matches,
       matches / report_rows AS match_rate,
       coalesce(sum(abs(diff_charges)), 0)::DECIMAL(29, 4) AS charges_gap
FROM compared_totals AS compared
GROUP BY CUBE (compared.source_system, compared.period)
HAVING count(*) > 0
