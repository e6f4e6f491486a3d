-- uses: customer_metrics, customer_segments
SELECT customer_id, frequency, frequency_segment
FROM customer_metrics
JOIN customer_segments USING (customer_id)
