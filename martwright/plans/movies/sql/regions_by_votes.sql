SELECT region_code, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS total_votes
FROM title_akas JOIN title_ratings ON tconst = title_id
GROUP BY region_code
ORDER BY total_votes DESC, region_code NULLS LAST
LIMIT 10
