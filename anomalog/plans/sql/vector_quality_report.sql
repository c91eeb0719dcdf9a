-- DuckDB reference for the vector_quality_report job, over the tables as views named after them.
SELECT text_id, text, CASE
  WHEN vec IS NULL THEN 'null' WHEN len(vec) <> 64 THEN 'length'
  WHEN list_bool_or(list_transform(vec, lambda v: isnan(v))) THEN 'nan'
  WHEN abs(sqrt(list_sum(list_transform(vec, lambda v: CAST(v AS DOUBLE) * CAST(v AS DOUBLE)))) - 1) > 0.001 THEN 'norm' END AS problem
FROM message_vectors WHERE problem IS NOT NULL
