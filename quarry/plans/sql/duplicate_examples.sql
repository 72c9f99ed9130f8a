SELECT min(example_id) AS first_id, count(DISTINCT example_id) AS n_ids, label,
       len(indices)::INT AS n_entries
FROM examples
GROUP BY label, indices, "values"
HAVING count(DISTINCT example_id) >= 2
