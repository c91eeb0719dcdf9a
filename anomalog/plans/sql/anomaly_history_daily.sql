-- DuckDB reference for the anomaly_history_daily job, over the tables as views named after them.
WITH d AS (SELECT row_id, event_time, log_level, service, message, request_id, user_name, client_ip, time_taken, recon_error, model_id FROM anomaly_history GROUP BY ALL)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS day, model_id,
  count(*) AS rows, count(DISTINCT request_id) AS requests, max(recon_error) AS max_error
FROM d GROUP BY ALL
