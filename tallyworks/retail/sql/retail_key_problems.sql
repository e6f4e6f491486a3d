WITH findings(table_name, problem, key_value, second_value) AS (
    SELECT 'loyalty_cards', 'repeated_key', customer_card_id, '' FROM loyalty_cards
    UNION ALL SELECT 'receipts', 'repeated_key', transaction_id, '' FROM receipts
    UNION ALL SELECT 'product_grid', 'repeated_key', sku_id, '' FROM product_grid
    UNION ALL SELECT 'store_prices', 'repeated_price', transaction_store_id, sku_id FROM store_prices
    UNION ALL SELECT 'receipts', 'unknown_card', customer_card_id, ''
        FROM receipts ANTI JOIN loyalty_cards USING (customer_card_id)
    UNION ALL SELECT 'receipts', 'unknown_store', transaction_store_id, ''
        FROM receipts ANTI JOIN store_prices USING (transaction_store_id)
    UNION ALL SELECT 'receipt_lines', 'unknown_receipt', transaction_id, ''
        FROM receipt_lines ANTI JOIN receipts USING (transaction_id)
    UNION ALL SELECT 'receipt_lines', 'unknown_sku', sku_id, ''
        FROM receipt_lines ANTI JOIN product_grid USING (sku_id)
    UNION ALL SELECT 'store_prices', 'unknown_sku', sku_id, ''
        FROM store_prices ANTI JOIN product_grid USING (sku_id)
)
SELECT *, count(*) AS row_count
FROM findings
WHERE key_value IS NOT NULL AND second_value IS NOT NULL
GROUP BY table_name, problem, key_value, second_value
HAVING count(*) > 1 OR starts_with(problem, 'unknown')
