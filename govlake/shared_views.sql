WITH deliveries AS (
    SELECT *, CASE WHEN json_valid(payload_json_text) THEN payload_json_text::JSON END AS card
    FROM (SELECT DISTINCT * FROM card_deliveries)
), judged_cards AS (
    SELECT *,
        CASE WHEN json_type(card) = 'OBJECT' THEN card ->> 'agent_id' END AS agent_id,
        sha256(payload_json_text) AS payload_hash,
        CASE WHEN card IS NULL THEN 'invalid_json'
            WHEN json_type(card) <> 'OBJECT' THEN 'not_an_object'
            WHEN coalesce(trim(card ->> 'agent_id', ' '), '') = '' THEN 'missing_agent_id' END AS load_error_message
    FROM deliveries
), valid_cards AS (
    SELECT * FROM judged_cards WHERE load_error_message IS NULL
), card_per_instant AS (
    SELECT * FROM valid_cards
    QUALIFY row_number() OVER (PARTITION BY source_system, agent_id, ingested_at ORDER BY ingest_id DESC) = 1
), newest_cards AS (
    SELECT * FROM card_per_instant QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_system, agent_id)
), card_headers AS (
    SELECT source_system, agent_id, ingested_at, ingest_id, payload_hash, struct_pack(
        agent_name := card ->> 'agent_name',
        agent_description := card ->> 'agent_description',
        protocol_version := card ->> 'protocol_version',
        preferred_transport := card ->> 'preferred_transport',
        supports_auth_ext_card := CASE (card -> 'supports_auth_ext_card')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END,
        card_version := card ->> 'card_version') AS header
    FROM card_per_instant
), card_items AS (
    SELECT source_system, agent_id, ingested_at, ingest_id, section,
        unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (
        SELECT *, json_extract(json_extract(card, '/' || section), '$[*]') AS items
        FROM (SELECT *, unnest(json_keys(card)) AS section FROM valid_cards))
), keyed_items AS (
    SELECT * FROM (
        SELECT *, CASE section
            WHEN 'tools' THEN [item ->> 'tool_id']
            WHEN 'ai_models' THEN [item ->> 'ai_model_id']
            WHEN 'data_sources' THEN [item ->> 'relationship_id']
            WHEN 'business_applications' THEN [item ->> 'business_application_id']
            WHEN 'business_processes' THEN [item ->> 'business_process_id']
            WHEN 'llm_models' THEN [item ->> 'name', item ->> 'version_number']
            WHEN 'guardrails' THEN [item ->> 'name']
            WHEN 'regulations' THEN [item ->> 'name', item ->> 'jurisdiction', item ->> 'requirement']
            ELSE [item ->> 'identifier'] END AS item_key
        FROM card_items)
    WHERE item_key[1] IS NOT NULL
), newest_items AS (
    SELECT * FROM (
        SELECT *, ingested_at AS updated_ts,
            min(ingested_at) OVER (PARTITION BY source_system, agent_id, section, item_key) AS created_ts
        FROM keyed_items)
    WHERE ingest_id IN (SELECT ingest_id FROM newest_cards)
    QUALIFY item_no = max(item_no) OVER (PARTITION BY ingest_id, section, item_key)
), newest_resources AS (
    SELECT mcp_server_id, resource ->> 'identifier' AS identifier, resource,
        min(ingested_at) OVER listings AS created_ts, max(ingested_at) OVER listings AS updated_ts
    FROM (
        SELECT *, item_key[1] AS mcp_server_id, unnest(json_extract(item, '$.resources[*]')) AS resource,
            generate_subscripts(json_extract(item, '$.resources[*]'), 1) AS resource_no
        FROM keyed_items WHERE section = 'mcp_servers')
    WHERE (resource ->> 'identifier') IS NOT NULL
    WINDOW listings AS (PARTITION BY mcp_server_id, resource ->> 'identifier')
    QUALIFY row_number() OVER (listings ORDER BY ingested_at DESC, ingest_id DESC, item_no DESC, resource_no DESC) = 1
), registered_agents AS (
    SELECT source_system, agent_id, min(agent_internal_id) AS agent_internal_id
    FROM agents WHERE agent_internal_id IS NOT NULL GROUP BY ALL
), current_agents AS (
    SELECT DISTINCT agent_internal_id FROM agents WHERE is_current AND agent_internal_id IS NOT NULL
), risk_bands (band, band_from, band_until) AS (
    VALUES ('LOW', -1e9, 4), ('MEDIUM', 4, 7), ('HIGH', 7, 9), ('CRITICAL', 9, 1e9)
), filled_revisions AS (
    SELECT * REPLACE (
        coalesce(blended_risk_class, (SELECT band FROM risk_bands
            WHERE blended_risk_score >= band_from AND blended_risk_score < band_until)) AS blended_risk_class,
        coalesce(aivss_class, (SELECT band FROM risk_bands
            WHERE aivss_score >= band_from AND aivss_score < band_until)) AS aivss_class,
        coalesce(regulatory_risk_class, (SELECT band FROM risk_bands
            WHERE regulatory_risk_score >= band_from AND regulatory_risk_score < band_until)) AS regulatory_risk_class)
    FROM (
        SELECT * REPLACE (coalesce(
            blended_risk_score, round((aivss_score + regulatory_risk_score) * 0.5, 2), aivss_score, regulatory_risk_score
        )::DECIMAL(10, 2) AS blended_risk_score)
        FROM assessment_feed)
), assessments AS (
    SELECT *, blended_risk_score AS risk_score, blended_risk_class AS risk_class FROM filled_revisions
    QUALIFY row_number() OVER (PARTITION BY risk_assessment_id ORDER BY ingested_at DESC, ingest_id DESC) = 1
), agent_risk AS (
    SELECT * FROM assessments WHERE agent_internal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_internal_id ORDER BY assessment_ts DESC, risk_assessment_id DESC) = 1
), governance_events AS (
    SELECT DISTINCT * FROM governance_feed
), agent_sensitivity AS (
    SELECT agent_internal_id, bool_or(contains_pii IS TRUE) AS contains_pii,
        bool_or(contains_phi IS TRUE) AS contains_phi, bool_or(contains_pci IS TRUE) AS contains_pci
    FROM agent_data_sources WHERE agent_internal_id IS NOT NULL GROUP BY ALL
), primary_models AS (
    SELECT agent_internal_id, model_name, model_provider FROM agent_ai_models WHERE is_primary_model
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id ORDER BY updated_ts DESC, ai_model_id DESC, model_name DESC, model_provider DESC) = 1
), lineage_edges AS (
    SELECT *, source_object_id AS src, target_object_id AS dst FROM agent_data_sources
    WHERE source_object_id IS NOT NULL AND target_object_id IS NOT NULL
), delegation_links AS (
    SELECT DISTINCT named.agent_internal_id AS src, delegate.agent_internal_id AS dst
    FROM (
        SELECT agent_internal_id, trim(unnest(CASE
            WHEN NOT json_valid(allowed_delegates) THEN string_split(allowed_delegates, ',')
            WHEN json_structure(allowed_delegates)::VARCHAR IN ('["VARCHAR"]', '["NULL"]')
                THEN json_extract_string(allowed_delegates, '$[*]')
            ELSE string_split(allowed_delegates, ',') END), ' ') AS name
        FROM agent_tools WHERE delegation_possible) AS named
    JOIN agents AS own ON own.agent_internal_id = named.agent_internal_id
    JOIN agents AS delegate ON delegate.source_system = own.source_system AND delegate.agent_id = named.name
    WHERE named.name <> '' AND delegate.agent_internal_id <> named.agent_internal_id
)
