-- Uploads of a provider begun less than six hours after the one before, two or more in a row.
WITH begun AS (
  SELECT provider_id, creation_datetime, completed_datetime,
    lag(creation_datetime) OVER (PARTITION BY provider_id ORDER BY creation_datetime) AS before
  FROM manifests
  WHERE provider_id IS NOT NULL AND creation_datetime <= TIMESTAMP '2024-01-30 12:00:00'),
numbered AS (
  SELECT *, count_if(before IS NULL OR creation_datetime - before >= INTERVAL 6 HOUR)
    OVER (PARTITION BY provider_id ORDER BY creation_datetime) AS burst
  FROM begun)
SELECT provider_id, min(creation_datetime) AS started_at, max(creation_datetime) AS last_started_at,
  count(*) AS uploads, count_if(completed_datetime IS NULL) AS unfinished
FROM numbered
GROUP BY provider_id, burst
HAVING count(*) > 1
