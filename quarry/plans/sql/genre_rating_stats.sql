WITH g AS (
  SELECT DISTINCT item_id, lower(trim(genre)) AS genre
  FROM (SELECT item_id, unnest(genres) AS genre FROM movies)
  WHERE genre IS NOT NULL
)
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_items,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN g ON g.item_id = r.item_id
WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
GROUP BY g.genre
