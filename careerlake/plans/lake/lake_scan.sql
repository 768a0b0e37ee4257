SELECT object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       try(decode(content)) AS html
FROM lake_objects
WHERE starts_with(object_key, 'raw/pages/') AND size_bytes > 0
  AND NOT regexp_matches(object_key, '/[._]')
