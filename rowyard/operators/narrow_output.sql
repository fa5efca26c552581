-- The narrow output as unchecked text.
SELECT row_id, row_fields['id'] AS id, row_fields['name'] AS name
FROM keyed_rows
WHERE tag = 'narrow'
