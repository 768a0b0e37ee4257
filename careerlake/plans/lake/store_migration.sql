SELECT object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256 FROM lake_objects
