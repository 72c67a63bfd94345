-- Providers whose last completed upload lies 48 hours or more before the newest upload of all.
WITH uploads AS (
    SELECT provider_id, max(date_trunc('milliseconds', completed_datetime)) AS last_upload
    FROM manifests
    WHERE provider_id IS NOT NULL AND completed_datetime IS NOT NULL
    GROUP BY provider_id
)
SELECT provider_id, last_upload, last_upload + INTERVAL 48 HOUR AS silent_from
FROM uploads
WHERE last_upload + INTERVAL 48 HOUR <= (SELECT max(last_upload) FROM uploads)
