WITH s AS (
  SELECT rating,
         CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), m AS (SELECT avg(rating) AS mu FROM s WHERE split = 'train')
SELECT m.mu,
       (SELECT count(*) FROM s WHERE split = 'test') AS n_test,
       sqrt((SELECT avg((rating - m.mu) * (rating - m.mu)) FROM s WHERE split = 'test')) AS rmse
FROM m
