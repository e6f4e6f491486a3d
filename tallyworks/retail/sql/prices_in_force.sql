-- The highest well-formed pair of prices of each store and SKU.
SELECT
    transaction_store_id AS store_id,
    sku_id,
    TRY_CAST(sku_purchase_price AS DECIMAL(19, 4)) AS purchase_price,
    TRY_CAST(sku_retail_price AS DECIMAL(19, 4)) AS retail_price
FROM store_prices
WHERE regexp_full_match(COLUMNS('^sku_.*_price$'), '[0-9]{1,12}(\.[0-9]+)?')
QUALIFY row_number() OVER (
    PARTITION BY store_id, sku_id ORDER BY purchase_price DESC, retail_price DESC
) = 1
