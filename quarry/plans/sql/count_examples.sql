SELECT count(*) AS n_examples,
       count(*) FILTER (WHERE label > 0.5) AS n_positive,
       count(*) FILTER (WHERE label <= 0.5) AS n_negative,
       count(*) FILTER (WHERE label IS NULL) AS n_null_label,
       count(*) FILTER (WHERE len(indices) = 0) AS n_empty,
       coalesce(sum(len(indices)), 0)::BIGINT AS n_entries
FROM examples
