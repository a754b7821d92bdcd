-- uses: aggregate_configured
SELECT * FROM aggregate_configured
