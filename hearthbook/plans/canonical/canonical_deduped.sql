-- uses: ranked_copies
SELECT * EXCLUDE (place) FROM ranked_copies WHERE place = 1
