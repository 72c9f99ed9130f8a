WITH g AS (
  SELECT len(indices)::DOUBLE AS score,
         count(*) FILTER (WHERE label > 0.5) AS p,
         count(*) FILTER (WHERE label <= 0.5) AS q
  FROM examples WHERE label IS NOT NULL
  GROUP BY 1
), c AS (
  SELECT p, q, coalesce(sum(q) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING), 0) AS q_below
  FROM g
)
SELECT (sum(p) + sum(q))::BIGINT AS n_rows, sum(p)::BIGINT AS n_positive,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN sum(p * (q_below + q / 2.0)) / (sum(p) * sum(q)) END AS auc
FROM c
