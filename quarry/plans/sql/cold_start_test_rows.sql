WITH s AS (
  SELECT user_id, item_id,
         CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), t AS (
  SELECT user_id NOT IN (SELECT user_id FROM s WHERE split = 'train') AS unseen_user,
         item_id NOT IN (SELECT item_id FROM s WHERE split = 'train') AS unseen_item
  FROM s WHERE split = 'test'
)
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE unseen_user) AS n_unseen_user,
       count(*) FILTER (WHERE unseen_item) AS n_unseen_item,
       count(*) FILTER (WHERE unseen_user OR unseen_item) AS n_unscorable
FROM t
