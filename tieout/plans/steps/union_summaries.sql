-- uses: standardize
SELECT * FROM standardize WHERE source_system <> 'd'
UNION ALL BY NAME
SELECT source_system, practitioner, period,
       charges AS charge, payments AS total_payment, adjustments AS adjustment
FROM standardize
WHERE source_system = 'd'
