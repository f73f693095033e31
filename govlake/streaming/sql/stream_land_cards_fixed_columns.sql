SELECT ingest_id, source_system, CASE WHEN load_error_message IS NULL THEN agent_id END AS agent_id, payload_hash,
    ingested_at, if(load_error_message IS NULL, 'LOADED', 'FAILED') AS load_status, load_error_message
FROM judged_cards
