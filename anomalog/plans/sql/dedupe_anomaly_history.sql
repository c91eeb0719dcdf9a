-- DuckDB reference for the dedupe_anomaly_history job, over the tables as views named after them.
SELECT min(output_file) AS output_file, row_id, event_time, log_level, service, message, request_id, user_name, client_ip, time_taken, recon_error, model_id
FROM anomaly_history GROUP BY ALL
