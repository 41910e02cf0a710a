SELECT tconst, title_type, primary_title, average_rating, num_votes
FROM title_basics JOIN title_ratings USING (tconst)
WHERE title_type = 'short'
ORDER BY average_rating DESC, tconst
LIMIT 10
