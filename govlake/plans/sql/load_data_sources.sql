SELECT source_system, agent_id,
    item ->> 'relationship_id' AS relationship_id,
    item ->> 'parent_relationship_id' AS parent_relationship_id,
    item ->> 'access_level' AS access_level,
    CASE (item -> 'contains_pii')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS contains_pii,
    CASE (item -> 'contains_phi')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS contains_phi,
    CASE (item -> 'contains_pci')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS contains_pci,
    item ->> 'source_object_id' AS source_object_id,
    item ->> 'source_object_domain' AS source_object_domain,
    item ->> 'source_object_name' AS source_object_name,
    item ->> 'source_object_type' AS source_object_type,
    item ->> 'target_object_id' AS target_object_id,
    item ->> 'target_object_domain' AS target_object_domain,
    item ->> 'target_object_name' AS target_object_name,
    item ->> 'target_object_type' AS target_object_type,
    created_ts, updated_ts
FROM newest_items WHERE section = 'data_sources'
