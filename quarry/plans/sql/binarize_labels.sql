SELECT example_id, label AS raw_label,
       CASE WHEN label IS NULL THEN NULL WHEN label > 0.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label01
FROM examples
