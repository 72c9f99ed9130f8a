WITH s AS (
  SELECT CASE WHEN label > 0.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label01,
         CASE WHEN ('0x' || substr(md5('42:' || example_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM examples
  WHERE label IS NOT NULL
), names(split) AS (VALUES ('train'), ('test'))
SELECT names.split, count(s.split)::BIGINT AS n_rows,
       count(s.split) FILTER (WHERE s.label01 = 1.0)::BIGINT AS n_positive
FROM names LEFT JOIN s ON s.split = names.split
GROUP BY names.split
