-- uses: trusted_rows
SELECT md5(source_system_code) AS source_system_key, source_system_code,
    name AS source_system_name, description, data_category, is_active
FROM source_systems WHERE source_system_code IN (SELECT source_system FROM trusted_rows)
