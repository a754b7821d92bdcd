-- uses: typed_lines
WITH footers AS (
    SELECT footer.source_system, footer.file_id, footer.row_no, footer.practitioner,
           footer.charges AS footer_charges,
           footer.payments AS footer_payments,
           footer.adjustments AS footer_adjustments,
           coalesce(sum(body.charges), 0)::DECIMAL(28, 4) AS charges,
           coalesce(sum(body.payments), 0)::DECIMAL(28, 4) AS payments,
           coalesce(sum(body.adjustments), 0)::DECIMAL(28, 4) AS adjustments
    FROM typed_lines AS footer
    LEFT JOIN (FROM typed_lines WHERE line_date IS NOT NULL) AS body USING (source_system, file_id)
    WHERE lower(footer.date_text) = 'total'
    GROUP BY ALL
)
SELECT *, (footer_charges = charges AND footer_payments = payments
           AND footer_adjustments = adjustments) IS NOT FALSE AS agrees
FROM footers
