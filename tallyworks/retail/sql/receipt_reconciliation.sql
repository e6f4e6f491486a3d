-- uses: clean_receipts, clean_lines
WITH compared AS (
    SELECT
        transaction_id,
        min(r.total) AS receipt_total,
        count(l.transaction_id) AS line_count,
        coalesce(sum(l.paid), 0)::DECIMAL(28, 4) AS lines_paid,
        CASE
            WHEN count(r.transaction_id) = 0 THEN 'no_receipt'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN receipt_total IS NULL THEN 'no_total'
            WHEN abs(receipt_total - lines_paid) > 0.01 THEN 'mismatch'
        END AS problem
    FROM clean_receipts r
    FULL JOIN clean_lines l USING (transaction_id)
    GROUP BY 1
)
SELECT * FROM compared WHERE transaction_id IS NOT NULL AND problem IS NOT NULL
