-- DuckDB reference for the duration_parse_failures job, over the tables as views named after them.
WITH p AS (SELECT time_taken, CAST(CASE WHEN regexp_full_match((CASE WHEN suffix(time_taken, 'ms') THEN time_taken[1:length(time_taken) - 2] ELSE time_taken END), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?(?:(?:(?:\p{Nd}(?:_?\p{Nd})*)?\.\p{Nd}(?:_?\p{Nd})*|\p{Nd}(?:_?\p{Nd})*\.?)(?:[eE][+-]?\p{Nd}(?:_?\p{Nd})*)?|(?i:infinity|inf|nan))[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN coalesce(TRY_CAST(replace(regexp_replace((CASE WHEN suffix(time_taken, 'ms') THEN time_taken[1:length(time_taken) - 2] ELSE time_taken END), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '_', '') AS DOUBLE), 0.0) ELSE 0.0 END AS FLOAT) AS time_val FROM (SELECT DISTINCT * FROM log_records))
SELECT time_taken, count(*) AS rows, any_value(time_val) AS time_val FROM p
WHERE time_taken IS NULL OR ((time_val = 0.0 OR isnan(time_val)) AND NOT regexp_full_match(time_taken, '[0-9]+ms'))
GROUP BY time_taken
