SELECT user_id, item_id, rating,
       user_id || '::' || item_id || '::'
         || CASE WHEN rating = floor(rating) AND abs(rating) < 1e15
                 THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END
         || '::' || CAST(floor(epoch(rated_at)) AS BIGINT) AS line
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rated_at IS NOT NULL
