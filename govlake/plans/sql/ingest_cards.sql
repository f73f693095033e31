SELECT ingest_id, string_split(source_file_path, '/')[-1] AS source_file_name, source_file_path, source_system, agent_id,
    CASE WHEN json_type(card) = 'OBJECT' THEN card ->> 'card_version' END AS card_version,
    payload_hash, ingestion_run_id, ingested_at, card IS NOT NULL AS is_valid_json,
    if(load_error_message IS NULL, 'LOADED', 'FAILED') AS load_status, load_error_message
FROM judged_cards
