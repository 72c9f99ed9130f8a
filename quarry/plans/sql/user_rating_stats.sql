SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id
