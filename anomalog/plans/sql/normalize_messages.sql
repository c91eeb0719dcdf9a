-- DuckDB reference for the normalize_messages job, over the tables as views named after them.
SELECT log_id, message, regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(message, 'None'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g') AS normalised FROM (SELECT DISTINCT * FROM log_records)
