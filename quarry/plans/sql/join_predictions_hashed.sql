WITH s AS (
  SELECT user_id, item_id, rating,
         CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
), test AS (SELECT user_id, item_id, rating FROM s WHERE split = 'test'),
pred AS (
  SELECT user_id, item_id, rating,
         list_sum(list_transform(range(10), lambda k:
           (('0x' || substr(md5('42:' || user_id || ':' || k), 1, 8))::BIGINT / 4294967296.0)
           * (('0x' || substr(md5('42:i' || item_id || ':' || k), 1, 8))::BIGINT / 4294967296.0)))
           AS prediction
  FROM test
  WHERE user_id IN (SELECT user_id FROM s WHERE split = 'train')
    AND item_id IN (SELECT item_id FROM s WHERE split = 'train')
)
SELECT p.user_id, p.item_id, p.prediction, t.rating
FROM pred p JOIN test t ON t.user_id = p.user_id AND t.item_id = p.item_id
