-- Each customer's segment at the analysis time, and a year before it.
-- uses: customer_snapshots
WITH ranked AS (
    SELECT
        *,
        count(*) OVER snapshot AS customers,
        row_number() OVER (snapshot ORDER BY average_check DESC NULLS FIRST, customer_id) AS by_check,
        row_number() OVER (snapshot ORDER BY frequency, customer_id) AS by_frequency,
        idle_hundredths * purchases / nullif(100 * active_days, 0) AS churn_rate
    FROM customer_snapshots
    WINDOW snapshot AS (PARTITION BY analysis_year)
), levels AS (
    SELECT
        *,
        (by_check <= 0.1 * customers)::INT + (by_check <= 0.35 * customers)::INT AS spend,
        (by_frequency <= 0.1 * customers)::INT + (by_frequency <= 0.35 * customers)::INT AS visits,
        if(churn_rate >= 0, (churn_rate > 2)::INT + (churn_rate > 5)::INT, 2) AS risk
    FROM ranked
)
SELECT
    analysis_year,
    customer_id,
    ['Low', 'Medium', 'High'][spend + 1] AS average_check_segment,
    ['Rarely', 'Occasionally', 'Often'][visits + 1] AS frequency_segment,
    churn_rate,
    ['Low', 'Medium', 'High'][risk + 1] AS churn_segment,
    9 * spend + 3 * visits + risk + 1 AS segment
FROM levels
