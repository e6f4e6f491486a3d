-- uses: offer_average_check_by_period, purchases
SELECT
    o.customer_id,
    o.group_id,
    o.required_check_measure,
    count(p.transaction_id) AS later_receipts,
    count(*) FILTER (p.total >= o.required_check_measure) AS qualifying_receipts,
    min(p.bought_at) FILTER (p.total >= o.required_check_measure) AS first_qualified_at
FROM offer_average_check_by_period o
LEFT JOIN purchases p ON p.customer_id = o.customer_id AND p.day >= DATE '2022-09-10'
GROUP BY ALL
