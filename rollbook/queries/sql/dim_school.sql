-- uses: staged_rows, trusted_positions
SELECT md5(school_id) AS school_key, md5(district_id) AS district_key,
    school_id AS source_school_id, run_id, source_file_id, source_row_number, source_system,
    run_started_at
FROM staged_rows NATURAL JOIN trusted_positions
QUALIFY 1 = row_number() OVER (PARTITION BY school_id ORDER BY run_started_at DESC,
    source_file_id DESC, source_row_number DESC, run_id DESC, district_id DESC)
