-- uses: signature_holdings
SELECT one.file_id, other.file_id AS other_file_id,
       sum(least(one.lines, other.lines))::BIGINT AS shared_lines,
       coalesce(sum(least(one.lines, other.lines) * one.charges), 0)::DECIMAL(28, 4) AS shared_charges
FROM signature_holdings AS one JOIN signature_holdings AS other USING (signature)
WHERE one.file_id < other.file_id
GROUP BY ALL
