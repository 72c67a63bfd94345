WITH uploads AS (
  SELECT p.uuid, p.type, p.customer_id, m.completed_datetime AS started_at,
         lead(m.completed_datetime) OVER (PARTITION BY p.uuid ORDER BY m.completed_datetime) AS ended_at
  FROM manifests m JOIN providers p ON p.uuid = m.provider_id
  WHERE m.completed_datetime <= TIMESTAMPTZ '2024-01-30 12:00:00+00'
), gaps AS (
  SELECT *, coalesce(ended_at, TIMESTAMPTZ '2024-01-30 12:00:00+00') AS until FROM uploads
)
SELECT uuid AS provider_id, type, customer_id, started_at, ended_at,
       CAST(floor(epoch(until - started_at) / 3600) AS BIGINT) AS hours,
       (SELECT count(*) FROM manifests u WHERE u.provider_id = uuid AND u.completed_datetime IS NULL
          AND u.creation_datetime > started_at AND u.creation_datetime < until) AS unfinished_uploads
FROM gaps WHERE epoch(until - started_at) >= 48 * 3600
