SELECT example_id,
       CASE WHEN label > 0.5 THEN '+1' ELSE '-1' END
       || CASE WHEN len(indices) = 0 THEN '' ELSE ' ' || array_to_string(
            list_transform(range(1, len(indices) + 1), lambda j:
              (indices[j] + 1) || ':' ||
              CASE WHEN isnan("values"[j]) THEN 'NaN'
                   WHEN "values"[j] = floor("values"[j]) AND abs("values"[j]) < 1e15
                     THEN CAST(CAST("values"[j] AS BIGINT) AS VARCHAR)
                   ELSE CAST("values"[j] AS VARCHAR) END), ' ') END AS line
FROM examples
WHERE label IS NOT NULL
