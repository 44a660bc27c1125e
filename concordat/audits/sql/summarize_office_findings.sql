-- uses: audit_offices
SELECT name AS check_name, count(f.check_name) AS findings,
       coalesce(array_to_string(list(entity ORDER BY entity NULLS LAST)[1:5], ' '), '')
           AS first_entities
FROM unnest(['repeated_institution', 'unexpected_diocese_role', 'no_role_group',
             'no_institution_id', 'no_diocese_id', 'repeated_role_name', 'unknown_role',
             'unlinked_person', 'ambiguous_inst_role']) checks(name)
LEFT JOIN audit_offices f ON f.check_name = name
GROUP BY name
