-- uses: customer_snapshots
SELECT
    customer_id,
    purchases,
    average_check,
    frequency,
    (idle_hundredths * 0.01)::DECIMAL(12, 2) AS inactive_period
FROM customer_snapshots
WHERE analysis_year = 2022
