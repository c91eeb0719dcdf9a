-- DuckDB reference for the anomalous_templates job, over the tables as views named after them.
WITH fw AS (
  SELECT model_id, layer, param, out_idx, in_idx, value FROM model_weights WHERE model_id IN (SELECT model_id FROM model_registry WHERE status = 'active')
),
fin AS (SELECT text_id AS k, vec FROM message_vectors WHERE text_id IN (
    SELECT min(text_id) FROM message_vectors WHERE vec IS NOT NULL AND len(vec) = 64 AND NOT list_bool_or(list_transform(vec, lambda v: v IS NULL OR isnan(v))) GROUP BY text)),
fx0 AS (
  SELECT k, generate_subscripts(vec, 1) - 1 AS j, CAST(unnest(vec) AS DOUBLE) AS x FROM fin
),
fh1 AS (
  SELECT h.k, w.model_id, w.out_idx AS j, greatest(sum(w.value * h.x) + any_value(b.value), 0) AS x
  FROM fx0 h JOIN fw w ON w.layer = 0 AND w.param = 'weight' AND w.in_idx = h.j
  JOIN fw b ON b.model_id = w.model_id AND b.layer = 0 AND b.param = 'bias' AND b.out_idx = w.out_idx
  GROUP BY h.k, w.model_id, w.out_idx
),
fh2 AS (
  SELECT h.k, h.model_id, w.out_idx AS j, greatest(sum(w.value * h.x) + any_value(b.value), 0) AS x
  FROM fh1 h JOIN fw w ON w.model_id = h.model_id AND w.layer = 1 AND w.param = 'weight' AND w.in_idx = h.j
  JOIN fw b ON b.model_id = h.model_id AND b.layer = 1 AND b.param = 'bias' AND b.out_idx = w.out_idx
  GROUP BY h.k, h.model_id, w.out_idx
),
fh3 AS (
  SELECT h.k, h.model_id, w.out_idx AS j, greatest(sum(w.value * h.x) + any_value(b.value), 0) AS x
  FROM fh2 h JOIN fw w ON w.model_id = h.model_id AND w.layer = 2 AND w.param = 'weight' AND w.in_idx = h.j
  JOIN fw b ON b.model_id = h.model_id AND b.layer = 2 AND b.param = 'bias' AND b.out_idx = w.out_idx
  GROUP BY h.k, h.model_id, w.out_idx
),
fout AS (
  SELECT h.k, h.model_id, w.out_idx AS j, sum(w.value * h.x) + any_value(b.value) AS x
  FROM fh3 h JOIN fw w ON w.model_id = h.model_id AND w.layer = 3 AND w.param = 'weight' AND w.in_idx = h.j
  JOIN fw b ON b.model_id = h.model_id AND b.layer = 3 AND b.param = 'bias' AND b.out_idx = w.out_idx
  GROUP BY h.k, h.model_id, w.out_idx
),
ferr AS (
  SELECT o.k, o.model_id, avg((o.x - x.x) * (o.x - x.x)) AS recon_error
  FROM fout o JOIN fx0 x ON x.k = o.k AND x.j = o.j
  GROUP BY o.k, o.model_id
),
thr AS (SELECT TRY_CAST(threshold_text AS DOUBLE) AS t FROM model_registry WHERE status = 'active'),
scored AS (
  SELECT mv.text, mv.text_id, e.recon_error FROM ferr e JOIN message_vectors mv ON mv.text_id = e.k
),
sd AS (
  SELECT l.*, regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(l.message, 'None'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)', '\1[IP]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g'), '(^|[^\pL\pN_])User\p{Nd}+([^\pL\pN_]|$)', '\1[USER]\2', 'g') AS norm FROM (SELECT DISTINCT * FROM log_records) l
),
sc AS (
  SELECT sd.*, s.text_id, s.recon_error, coalesce(s.recon_error > (SELECT t FROM thr), false) AS is_anomaly
  FROM sd LEFT JOIN scored s ON s.text = sd.norm
)
SELECT norm AS text, count(*) AS rows, count(DISTINCT service) AS services, any_value(recon_error) AS recon_error
FROM sc WHERE message IS NOT NULL AND is_anomaly GROUP BY norm
