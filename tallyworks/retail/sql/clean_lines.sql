-- The well-formed receipt lines, typed.
SELECT
    transaction_id,
    sku_id,
    TRY_CAST(sku_amount AS DECIMAL(19, 4)) AS quantity,
    TRY_CAST(sku_summ AS DECIMAL(19, 4)) AS list_value,
    TRY_CAST(sku_summ_paid AS DECIMAL(19, 4)) AS paid,
    TRY_CAST(sku_discount AS DECIMAL(19, 4)) AS discount
FROM receipt_lines
WHERE coalesce(
    regexp_full_match(COLUMNS('^sku_(amount|summ|summ_paid|discount)$'), '[0-9]{1,12}(\.[0-9]+)?'),
    true
)
