SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, item_id,
       count(*) AS n_ratings, sum(rating) AS sum_rating
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rated_at IS NOT NULL
GROUP BY 1, 2
