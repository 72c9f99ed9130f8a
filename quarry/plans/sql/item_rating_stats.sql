SELECT r.item_id, m.title, r.n_ratings, r.n_users, r.mean_rating, r.stddev_rating
FROM (
  SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
         avg(rating) AS mean_rating,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS stddev_rating
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY item_id
) r LEFT JOIN movies m ON m.item_id = r.item_id
