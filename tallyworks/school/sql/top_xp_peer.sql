-- uses: total_xp
SELECT peer, xp FROM total_xp ORDER BY xp DESC, peer LIMIT 1
