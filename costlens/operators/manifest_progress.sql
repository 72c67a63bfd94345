SELECT id AS manifest_id, len(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL))::BIGINT AS num_processed_files,
  len(file_completed_datetimes)::BIGINT AS num_total_files,
  list_max(list_filter(file_completed_datetimes, lambda x: x IS NOT NULL)) AS updated_datetime
FROM manifests WHERE len(file_completed_datetimes) > 0
