SELECT ingestion_run_id, source_system, count(DISTINCT source_file_path) AS file_count, count(*) AS record_count,
    count(*) FILTER (load_error_message IS NULL) AS success_count, count(load_error_message) AS failure_count,
    min(ingested_at) AS started_at, max(ingested_at) AS completed_at,
    CASE WHEN failure_count = 0 THEN 'SUCCESS' WHEN success_count = 0 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
    string_agg(DISTINCT load_error_message, ',' ORDER BY load_error_message) AS error_summary
FROM judged_cards GROUP BY ingestion_run_id, source_system
