SELECT role_id,
       nullif(nullif(role_name, ''), 'NULL') AS role_name,
       nullif(nullif(graph_id, ''), 'NULL') AS graph_id
FROM catalogue_roles r
LEFT JOIN catalogue_links l ON l.item_id = r.role_id AND l.authority_id = 42
