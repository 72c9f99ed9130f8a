SELECT user_id, item_id, rating
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
