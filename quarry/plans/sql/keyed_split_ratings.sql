SELECT user_id, item_id, rating,
       CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8))::BIGINT
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
