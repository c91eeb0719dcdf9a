-- DuckDB reference for the dedupe_log_records job, over the tables as views named after them.
SELECT * FROM (SELECT DISTINCT * FROM log_records)
