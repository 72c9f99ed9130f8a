WITH v AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY user_id, item_id
           ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
  FROM v
)
SELECT user_id, item_id, rating, rated_at, loaded_at, n_versions
FROM ranked WHERE rn = 1
