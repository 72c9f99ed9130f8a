SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day,
       count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       count(*) FILTER (WHERE epoch(loaded_at) - epoch(rated_at) > 86400) AS n_late
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rated_at IS NOT NULL
GROUP BY 1
