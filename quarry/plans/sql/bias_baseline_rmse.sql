WITH s AS (
  SELECT user_id, item_id, rating,
         CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), m AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train'),
bi AS (
  SELECT item_id, sum(rating - m.mu) / (count(*) + 25) AS b_i
  FROM s, m WHERE split = 'train' GROUP BY item_id
), bu AS (
  SELECT s.user_id, sum(s.rating - m.mu - bi.b_i) / (count(*) + 10) AS b_u
  FROM s JOIN bi ON bi.item_id = s.item_id, m
  WHERE split = 'train' GROUP BY s.user_id
), t AS (
  SELECT m.mu + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0) - s.rating AS err,
         bu.b_u IS NOT NULL AND bi.b_i IS NOT NULL AS seen
  FROM s LEFT JOIN bi ON bi.item_id = s.item_id LEFT JOIN bu ON bu.user_id = s.user_id, m
  WHERE split = 'test'
)
SELECT count(*) AS n_test, sqrt(avg(err * err)) AS rmse,
       sqrt(avg(err * err) FILTER (WHERE seen)) AS rmse_seen
FROM t
