WITH uploads AS (
    SELECT cluster_id, id, operator_version, creation_datetime,
           operator_version IS DISTINCT FROM lag(operator_version) OVER (PARTITION BY cluster_id ORDER BY creation_datetime, id) AS starts
    FROM manifests
    WHERE cluster_id IS NOT NULL AND operator_version IS NOT NULL AND creation_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cluster_id ORDER BY creation_datetime, id ROWS UNBOUNDED PRECEDING) AS period
    FROM uploads
), periods AS (
    SELECT cluster_id, period, arg_min(id, (creation_datetime, id)) AS first_manifest_id, any_value(operator_version) AS operator_version,
           min(creation_datetime) AS valid_from, count(*) AS uploads
    FROM numbered GROUP BY cluster_id, period
)
SELECT cluster_id, first_manifest_id, operator_version, valid_from,
       lead(valid_from) OVER (PARTITION BY cluster_id ORDER BY period) AS valid_to, uploads
FROM periods
