-- Labour and work order days judged against the four weeks around them.
-- uses: centred_volume_scores
SELECT * RENAME (day AS activity_date) FROM centred_volume_scores WHERE feed <> 'inventory'
