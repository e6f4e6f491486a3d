WITH cells AS (
    SELECT 'loyalty_cards' AS table_name, * FROM (UNPIVOT loyalty_cards ON COLUMNS(*))
    UNION ALL SELECT 'receipts', * FROM (UNPIVOT receipts ON COLUMNS(*))
    UNION ALL SELECT 'receipt_lines', * FROM (UNPIVOT receipt_lines ON COLUMNS(*))
    UNION ALL SELECT 'product_grid', * FROM (UNPIVOT product_grid ON COLUMNS(*))
    UNION ALL SELECT 'store_prices', * FROM (UNPIVOT store_prices ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS bad_value, count(*) AS row_count
FROM cells
WHERE NOT CASE
    WHEN name IN ('customer_name', 'customer_surname')
        THEN regexp_full_match(value, '[A-Za-z\x{0410}-\x{044F}]{2,}')
    WHEN name = 'customer_primary_email' THEN regexp_full_match(
        value,
        '[A-Za-z0-9_.-]+@(\[([0-9]{1,3}\.){3}|([A-Za-z0-9-]+\.)+)([A-Za-z]{2,4}|[0-9]{1,3})\]?'
    )
    WHEN name = 'customer_primary_phone' THEN regexp_full_match(value, '\+7[0-9]{10}')
    WHEN name IN ('sku_name', 'group_name') THEN NOT regexp_full_match(value, '[0-9+_@.-]+')
    WHEN name = 'group_id' THEN regexp_full_match(value, '[0-9]+')
    WHEN name = 'transaction_datetime'
        THEN regexp_full_match(value, '\d\d\.\d\d\.\d{4} \d?\d:\d\d:\d\d')
            AND coalesce(year(try_strptime(value, '%d.%m.%Y %H:%M:%S')), 0) > 0
    WHEN ends_with(name, '_id') THEN true
    ELSE regexp_full_match(value, '[0-9]{1,12}(\.[0-9]+)?')
END
GROUP BY ALL
