-- DuckDB reference for the compose_model_text job, over the tables as views named after them.
WITH prep AS (
  SELECT log_id, log_level, service, regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(message, 'None'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g') AS message, CAST(CASE WHEN regexp_full_match((CASE WHEN suffix(time_taken, 'ms') THEN time_taken[1:length(time_taken) - 2] ELSE time_taken END), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?(?:(?:(?:\p{Nd}(?:_?\p{Nd})*)?\.\p{Nd}(?:_?\p{Nd})*|\p{Nd}(?:_?\p{Nd})*\.?)(?:[eE][+-]?\p{Nd}(?:_?\p{Nd})*)?|(?i:infinity|inf|nan))[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN coalesce(TRY_CAST(replace(regexp_replace((CASE WHEN suffix(time_taken, 'ms') THEN time_taken[1:length(time_taken) - 2] ELSE time_taken END), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '_', '') AS DOUBLE), 0.0) ELSE 0.0 END AS FLOAT) AS time_val FROM (SELECT DISTINCT * FROM log_records)
),
train AS (
  SELECT * FROM prep WHERE log_level IS NOT NULL AND service IS NOT NULL AND NOT isnan(time_val)
)
SELECT log_id, 'LOGLEVEL=' || log_level || ' SERVICE=' || service || ' TIME=' || CAST(CAST(time_val AS DOUBLE) AS VARCHAR) || ' TEXT=' || message AS text FROM train
