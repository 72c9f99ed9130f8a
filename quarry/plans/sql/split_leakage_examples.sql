WITH s AS (
  SELECT example_id, indices, "values",
         CASE WHEN label > 0.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label01,
         CASE WHEN ('0x' || substr(md5('42:' || example_id), 1, 8))::BIGINT
                   / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM examples
  WHERE label IS NOT NULL
), leaked AS (
  SELECT t.example_id FROM s t
  WHERE t.split = 'test' AND EXISTS (
    SELECT 1 FROM s r WHERE r.split = 'train' AND r.label01 = t.label01
      AND r.indices = t.indices AND r."values" = t."values")
)
SELECT (SELECT count(*) FROM s WHERE split = 'test') AS n_test,
       (SELECT count(*) FROM leaked) AS n_leaked,
       (SELECT count(DISTINCT example_id) FROM leaked) AS n_leaked_ids
