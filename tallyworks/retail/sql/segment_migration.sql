-- uses: segment_snapshots, customer_segments
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS from_share
FROM (
    SELECT coalesce(was.segment, 0) AS from_segment, now.segment AS to_segment, count(*) AS customers
    FROM customer_segments now
    LEFT JOIN segment_snapshots was ON was.customer_id = now.customer_id AND was.analysis_year = 2021
    GROUP BY ALL
)
