-- uses: friend_counts
SELECT *, row_number() OVER (ORDER BY friends_count DESC, peer)::INT AS place
FROM friend_counts
QUALIFY place <= 10
