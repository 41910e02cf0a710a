SELECT region_code, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS total_votes
FROM title_akas JOIN title_ratings ON tconst = title_id
GROUP BY region_code
HAVING sum(num_votes) > 1000
ORDER BY round(avg(average_rating), 9) DESC, region_code NULLS LAST
LIMIT 10
