-- DuckDB reference for the holdout_split job, over the tables as views named after them.
SELECT log_id, CAST(('0x' || substr(md5('42:' || CAST(log_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
  CASE WHEN ('0x' || substr(md5('42:' || CAST(log_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT log_id FROM log_records)
