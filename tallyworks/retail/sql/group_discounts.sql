-- The discounts that each customer took in each group, and the offer depths they lead to.
-- uses: counted_lines
SELECT
    customer_id,
    group_id,
    count(DISTINCT transaction_id) AS discounted_receipts,
    min(saved / listed) AS min_discount,
    5 * min((20 * saved + listed - 1) // listed) AS depth_rounded_up,
    5 * min((40 * saved + listed) // (2 * listed)) AS depth_to_nearest
FROM (
    SELECT *, (discount * 10000)::BIGINT AS saved, nullif((list_value * 10000)::BIGINT, 0) AS listed
    FROM counted_lines
)
WHERE saved > 0
GROUP BY ALL
