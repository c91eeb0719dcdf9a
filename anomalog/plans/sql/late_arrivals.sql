-- DuckDB reference for the late_arrivals job, over the tables as views named after them.
SELECT service, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600000000) AS late,
  max(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM log_records) GROUP BY service HAVING late > 0
