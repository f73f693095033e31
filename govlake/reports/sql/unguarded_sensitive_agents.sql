SELECT source_system, agent_id, card ->> 'agent_name' AS agent_name, flags.* EXCLUDE (ingest_id)
FROM newest_cards JOIN (
    SELECT ingest_id,
        bool_or(section = 'data_sources' AND (item -> 'contains_pii')::VARCHAR = 'true') IS TRUE AS contains_pii,
        bool_or(section = 'data_sources' AND (item -> 'contains_phi')::VARCHAR = 'true') IS TRUE AS contains_phi,
        bool_or(section = 'data_sources' AND (item -> 'contains_pci')::VARCHAR = 'true') IS TRUE AS contains_pci,
        bool_or(section = 'knowledge_sources' AND (item -> 'is_sensitive')::VARCHAR = 'true') IS TRUE AS has_sensitive_knowledge
    FROM newest_items GROUP BY ingest_id HAVING NOT bool_or(section = 'guardrails')
) AS flags USING (ingest_id)
WHERE contains_pii OR contains_phi OR contains_pci OR has_sensitive_knowledge
