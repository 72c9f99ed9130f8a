SELECT item_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings
GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)
