WITH v AS (
WITH f AS (
  SELECT line_id, path, line_no, value, string_split(value, '::') AS fields
  FROM rating_lines
), g AS (
  SELECT *,
         coalesce(list_max(list_transform(fields, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)
           AS n_fields,
         fields[1] AS f1, fields[2] AS f2,
         regexp_replace(fields[3], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS f3
  FROM f
)
SELECT line_id, path, line_no, f1, f2, f3, fields,
       CASE WHEN regexp_full_match(value, '\s*') THEN 'blank'
            WHEN n_fields < 3 THEN 'too_few_fields'
            WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+')
                      AND coalesce(TRY_CAST(f1 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
                      AND regexp_full_match(f2, '[+-]?[0-9]+')
                      AND coalesce(TRY_CAST(f2 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
              THEN 'bad_id'
            WHEN NOT regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity)')
              THEN 'bad_rating'
            WHEN isnan(TRY_CAST(f3 AS DOUBLE)) OR isinf(TRY_CAST(f3 AS DOUBLE)) THEN 'nan_rating'
            ELSE 'ok' END AS status
FROM g
)
SELECT line_id, path, f1::INT AS user_id, f2::INT AS item_id, f3::DOUBLE AS rating,
       CASE WHEN regexp_full_match(regexp_replace(fields[4], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g'), '[0-9]+')
            THEN make_timestamptz(TRY_CAST(regexp_replace(fields[4], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS BIGINT) * 1000000)
       END AS rated_at
FROM v WHERE status = 'ok'
