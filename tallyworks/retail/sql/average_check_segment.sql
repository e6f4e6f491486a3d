-- uses: customer_metrics, customer_segments
SELECT customer_id, average_check, average_check_segment
FROM customer_metrics
JOIN customer_segments USING (customer_id)
