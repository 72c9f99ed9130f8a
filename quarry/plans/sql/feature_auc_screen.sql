WITH e AS (
  SELECT CASE WHEN label > 0.5 THEN 1 ELSE 0 END AS y, indices, "values"
  FROM examples WHERE label IS NOT NULL
), tot AS (SELECT sum(y) AS P, count(*) - sum(y) AS Q FROM e),
ent AS (SELECT y, unnest(indices) AS feature, unnest("values") AS value FROM e),
pf AS (SELECT feature, count(*) AS n_rows, sum(y) AS p_f FROM ent GROUP BY feature),
g AS (
  SELECT feature, value AS s, sum(y) AS p, count(*) - sum(y) AS q FROM ent GROUP BY feature, value
  UNION ALL
  SELECT feature, 0.0 AS s, tot.P - p_f AS p, tot.Q - (n_rows - p_f) AS q FROM pf, tot
), g2 AS (SELECT feature, s, sum(p) AS p, sum(q) AS q FROM g GROUP BY feature, s),
c AS (
  SELECT feature, p, q,
         coalesce(sum(q) OVER (PARTITION BY feature ORDER BY s
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
  FROM g2
)
SELECT c.feature, pf.n_rows,
       CASE WHEN sum(c.p) > 0 AND sum(c.q) > 0
            THEN sum(c.p * (c.qb + c.q / 2.0)) / (sum(c.p) * sum(c.q)) END AS auc
FROM c JOIN pf ON pf.feature = c.feature
GROUP BY c.feature, pf.n_rows
