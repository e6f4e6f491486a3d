-- One typed row per well-formed receipt.
SELECT DISTINCT
    transaction_id,
    customer_card_id,
    TRY_CAST(transaction_summ AS DECIMAL(18, 4)) AS total,
    try_strptime(transaction_datetime, '%d.%m.%Y %H:%M:%S') AS bought_at,
    transaction_store_id AS store_id
FROM receipts
WHERE coalesce(regexp_full_match(transaction_summ, '[0-9]{1,12}(\.[0-9]+)?'), true)
  AND (transaction_datetime IS NULL
       OR regexp_full_match(transaction_datetime, '\d\d\.\d\d\.\d{4} \d?\d:\d\d:\d\d')
          AND year(bought_at) > 0)
