-- uses: customer_metrics, customer_segments, primary_store
SELECT
    customer_id,
    m.average_check AS customer_average_check,
    s.average_check_segment AS customer_average_check_segment,
    m.frequency AS customer_frequency,
    s.frequency_segment AS customer_frequency_segment,
    m.inactive_period AS customer_inactive_period,
    s.churn_rate AS customer_churn_rate,
    s.churn_segment AS customer_churn_segment,
    s.segment AS customer_segment,
    p.primary_store AS customer_primary_store
FROM customer_metrics m
JOIN customer_segments s USING (customer_id)
JOIN primary_store p USING (customer_id)
