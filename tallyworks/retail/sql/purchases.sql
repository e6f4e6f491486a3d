-- The dated receipts of known customers.
-- uses: clean_receipts
SELECT r.*, c.customer_id, r.bought_at::DATE AS day
FROM clean_receipts r
JOIN loyalty_cards c USING (customer_card_id)
WHERE c.customer_id IS NOT NULL AND r.bought_at IS NOT NULL
