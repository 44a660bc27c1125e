-- uses: download_bindings
SELECT download_id, query_name, n::INT AS binding_no,
       regexp_replace(coalesce(b ->> '$.person.value', b ->> '$.item.value'),
                      '^https://graph\.example/entity/', '') AS graph_id,
       b ->> '$.catalogue.value' AS catalogue_id,
       b ->> '$.number.value' AS number_text,
       b ->> '$.label.value' AS label,
       b ->> '$.alternative.value' AS alias
FROM download_bindings
