SELECT count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
