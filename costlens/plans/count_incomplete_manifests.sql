WITH pc AS (
  SELECT p.*, c.account_id AS c_account_id, c.org_id AS c_org_id
  FROM providers p JOIN customers c ON p.customer_id = c.id
), prog AS (
  SELECT m.*, len(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL)) AS num_processed_files,
         len(file_completed_datetimes) AS num_total_files,
         list_max(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL)) AS updated_datetime
  FROM manifests m WHERE len(file_completed_datetimes) > 0),
inc AS (
  SELECT prog.*, pc.customer_id AS p_customer_id, pc.type AS p_type, pc.c_account_id, pc.c_org_id,
         c.schema_name FROM prog JOIN pc ON prog.provider_id = pc.uuid JOIN customers c ON c.id = pc.customer_id
  WHERE prog.creation_datetime >= TIMESTAMPTZ '2024-01-29 00:00:00+00'
    AND num_processed_files < num_total_files
    AND updated_datetime < TIMESTAMPTZ '2024-01-30 11:50:00+00')
SELECT count(*) AS count, COALESCE(c_account_id, 'unknown') AS account_id, p_type AS source_type, c_org_id AS org_id
FROM inc GROUP BY c_account_id, c_org_id, p_type, creation_datetime
