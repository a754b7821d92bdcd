-- uses: union_summaries
SELECT source_system, practitioner,
       if(source_system = 'a', period, NULL) AS date_post,
       if(source_system = 'a', NULL, period) AS month,
       charges, payments, adjustments, charge, total_payment, adjustment, db_practice_name
FROM union_summaries
