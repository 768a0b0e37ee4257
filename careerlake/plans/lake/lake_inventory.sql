SELECT object_key, row_number() OVER (ORDER BY object_key) AS key_no,
       octet_length(content) AS size_bytes, modified_at
FROM lake_objects
WHERE starts_with(object_key, 'bronze/')
