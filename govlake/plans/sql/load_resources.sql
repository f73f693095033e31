SELECT mcp_server_id, identifier,
    resource ->> 'name' AS name,
    resource ->> 'description' AS description,
    resource ->> 'uri_template' AS uri_template,
    resource ->> 'mime_type' AS mime_type,
    resource ->> 'type' AS type,
    resource ->> 'tags' AS tags,
    resource ->> 'version' AS version,
    created_ts, updated_ts
FROM newest_resources
