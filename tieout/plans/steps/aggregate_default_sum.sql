SELECT practitioner, month_text AS period,
       coalesce(sum(billed_charge), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payment), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(contractual_adjustment), 0)::DECIMAL(28, 4) AS adjustments,
       string_agg(practitioner_name, '' ORDER BY file_id, row_no) AS db_practice_name
FROM export_c
WHERE month_text IS NOT NULL
GROUP BY ALL
