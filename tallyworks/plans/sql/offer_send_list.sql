-- uses: combined_offers
WITH records AS (
    SELECT DISTINCT * EXCLUDE (record_id) FROM card_holders
), sole AS (
    SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT
    o.*,
    customer_name,
    customer_surname,
    CASE WHEN regexp_full_match(
        customer_primary_email,
        '[A-Za-z0-9_.-]+@(\[([0-9]{1,3}\.){3}|([A-Za-z0-9-]+\.)+)([A-Za-z]{2,4}|[0-9]{1,3})\]?'
    ) THEN customer_primary_email END AS email,
    CASE WHEN regexp_full_match(customer_primary_phone, '\+7[0-9]{10}') THEN customer_primary_phone END AS phone,
    CASE
        WHEN NOT EXISTS (FROM records WHERE records.customer_id = o.customer_id) THEN 'no_holder'
        WHEN sole.customer_id IS NULL THEN 'conflicting_holder'
        WHEN email IS NULL AND phone IS NULL THEN 'no_contact'
        ELSE 'ready'
    END AS status
FROM combined_offers o
LEFT JOIN sole ON sole.customer_id = o.customer_id
