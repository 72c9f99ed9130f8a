WITH t AS (
  SELECT line_id, path, line_no, value,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed
  FROM libsvm_lines
), k AS (
  SELECT *, regexp_split_to_array(trimmed, '\s+') AS tokens FROM t
), e AS (
  SELECT *, tokens[2:] AS entries,
         list_transform(tokens[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx
  FROM k
), s AS (
  SELECT line_id, path, line_no, value, tokens, entries, idx,
         CASE WHEN trimmed = '' OR starts_with(trimmed, '#') THEN 'skipped'
              WHEN NOT regexp_full_match(tokens[1],
                     '[+-]?([0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN 'bad_label'
              WHEN NOT coalesce(list_aggregate(list_transform(entries, lambda x:
                     regexp_full_match(x, '[+-]?[0-9]+:[+-]?([0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|NaN|Infinity)')
                     AND TRY_CAST(split_part(x, ':', 1) AS INTEGER) IS NOT NULL), 'bool_and'), true)
                THEN 'bad_token'
              WHEN coalesce(list_aggregate(list_transform(idx, lambda i: i < 1), 'bool_or'), false)
                THEN 'index_zero'
              WHEN NOT coalesce(list_aggregate(list_transform(range(1, len(idx)),
                     lambda j: idx[j + 1] > idx[j]), 'bool_and'), true) THEN 'unsorted'
              ELSE 'ok' END AS status
  FROM e
)
SELECT coalesce(max(CASE WHEN len(idx) > 0 THEN idx[len(idx)] END), 0)::INT AS num_features,
       count(*) AS n_examples, coalesce(sum(len(entries)), 0)::BIGINT AS n_entries
FROM s WHERE status = 'ok'
