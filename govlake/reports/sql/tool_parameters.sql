WITH tools AS (
    SELECT * FROM agent_tools WHERE agent_internal_id IS NOT NULL AND tool_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agent_internal_id, tool_id ORDER BY updated_ts DESC, input_schema_json_text DESC,
            output_schema_json_text DESC, default_config_json_text DESC) = 1
), sides AS (
    SELECT agent_internal_id, tool_id, 'input' AS direction, try_cast(input_schema_json_text AS JSON) AS declared,
        try_cast(default_config_json_text AS JSON) AS defaults
    FROM tools
    UNION ALL
    SELECT agent_internal_id, tool_id, 'output', try_cast(output_schema_json_text AS JSON), NULL FROM tools
), parameters AS (
    SELECT *, '/' || replace(replace(name, '~', '~0'), '/', '~1') AS pointer
    FROM (SELECT *, unnest(json_keys(declared, '$.properties')) AS name FROM sides)
)
SELECT agent_internal_id, tool_id, direction, name AS parameter_name,
    json_extract_string(declared, '/properties' || pointer || '/type') AS parameter_type,
    list_contains(json_extract_string(declared, '$.required[*]'), name) IS TRUE AS is_required,
    coalesce(
        json_extract_string(defaults, pointer), json_extract_string(declared, '/properties' || pointer || '/default')
    ) AS default_value
FROM parameters
