WITH stored AS (
    SELECT *, struct_pack(
        agent_name, agent_description, protocol_version, preferred_transport, supports_auth_ext_card, card_version) AS header
    FROM agents
), observed AS (
    SELECT * FROM (
        SELECT source_system, agent_id, ingested_at, ingest_id, header FROM card_headers
        UNION ALL
        SELECT source_system, agent_id, valid_from_ts, NULL, header
        FROM stored SEMI JOIN card_headers USING (source_system, agent_id) WHERE valid_from_ts IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY source_system, agent_id, ingested_at
        ORDER BY ingest_id DESC, header.agent_name DESC, header.agent_description DESC, header.protocol_version DESC,
            header.preferred_transport DESC, header.supports_auth_ext_card DESC, header.card_version DESC) = 1
), starts AS (
    SELECT * FROM observed
    QUALIFY header IS DISTINCT FROM lag(header) OVER (PARTITION BY source_system, agent_id ORDER BY ingested_at)
)
SELECT source_system, agent_id, header.*, valid_from_ts, valid_to_ts, is_current
FROM stored ANTI JOIN (SELECT source_system, agent_id FROM card_headers) USING (source_system, agent_id)
UNION ALL
SELECT source_system, agent_id, header.*, ingested_at,
    lead(ingested_at) OVER versions, lead(ingested_at) OVER versions IS NULL
FROM starts WINDOW versions AS (PARTITION BY source_system, agent_id ORDER BY ingested_at)
