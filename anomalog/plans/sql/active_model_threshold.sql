-- DuckDB reference for the active_model_threshold job, over the tables as views named after them.
SELECT model_id, status, text_mode,
  CASE WHEN regexp_full_match(threshold_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(threshold_text AS DOUBLE) END AS threshold,
  status = 'active' AS is_active
FROM model_registry
