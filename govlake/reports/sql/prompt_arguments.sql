SELECT source_system, agent_id, item_key[1] AS prompt_id, argument_no::INT AS argument_no,
    argument ->> 'name' AS argument_name, argument ->> 'type' AS argument_type,
    ((argument -> 'required')::VARCHAR = 'true') IS TRUE AS is_required, argument ->> 'default' AS default_value
FROM (
    SELECT *, unnest(arguments) AS argument, generate_subscripts(arguments, 1) AS argument_no
    FROM (
        SELECT *, json_extract(try_cast(item ->> 'arguments' AS JSON), '$[*]') AS arguments
        FROM newest_items WHERE section = 'prompt_templates'))
WHERE argument_name IS NOT NULL
