WITH e AS (
  SELECT label, unnest(indices) AS feature, unnest("values") AS value FROM examples
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE label > 0.5) AS n_positive,
       sum(value) AS sum_value, max(value) AS max_value,
       ln((SELECT count(*) FROM examples) / count(*)) AS idf
FROM e
GROUP BY feature
