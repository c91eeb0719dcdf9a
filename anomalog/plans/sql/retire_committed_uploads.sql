-- DuckDB reference for the retire_committed_uploads job, over the tables as views named after them.
SELECT p.file_name, p.batch_id, p.committed_at, l.n_lines
FROM processed_files p JOIN (SELECT file_name, count(*) AS n_lines FROM upload_lines GROUP BY file_name) l USING (file_name)
