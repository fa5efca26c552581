-- The wide output's fields without its key.
SELECT row_fields['id'] AS id, row_fields['name'] AS name, row_fields['extra_field'] AS extra_field
FROM keyed_rows
WHERE tag = 'wide'
