-- uses: trusted_positions
WITH sightings AS (
    SELECT *, [district_id, school_id, grade_level, active::TEXT] AS placement
    FROM staged_students NATURAL JOIN trusted_positions WHERE student_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY student_id, run_started_at
        ORDER BY source_file_id DESC, source_row_number DESC)
), changes AS (
    SELECT * FROM sightings
    QUALIFY placement IS DISTINCT FROM
        lag(placement) OVER (PARTITION BY student_id ORDER BY run_started_at)
)
SELECT md5('demo-salt|student|' || student_id) AS student_key,
    (row_number() OVER timeline)::INT AS version_number, md5(district_id) AS district_key,
    md5(school_id) AS school_key, grade_level, active AS is_active, run_started_at AS valid_from,
    lead(run_started_at) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY student_id ORDER BY run_started_at)
