-- Each timed, valid rating with the number and mean of strictly earlier ones of its user and its movie.
WITH valid AS (
    SELECT user_id, item_id, rated_at, rating FROM ratings
    WHERE rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT user_id, item_id, rated_at,
       CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       count(*) OVER by_user AS n_user_before, avg(rating) OVER by_user AS mean_user_before,
       count(*) OVER by_item AS n_item_before, avg(rating) OVER by_item AS mean_item_before
FROM valid
WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       by_item AS (PARTITION BY item_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
