WITH s AS (
  SELECT user_id, item_id,
         CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), names(split) AS (VALUES ('train'), ('test'))
SELECT names.split,
       count(s.split)::BIGINT AS n_rows,
       count(DISTINCT s.user_id)::BIGINT AS n_users,
       count(DISTINCT s.item_id)::BIGINT AS n_items
FROM names LEFT JOIN s ON s.split = names.split
GROUP BY names.split
