-- uses: customer_segments
SELECT customer_id, churn_rate, churn_segment FROM customer_segments
