-- uses: fact_rows
WITH passed_then AS (
    SELECT run_id FROM quality_runs WHERE started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY status = 'passed'
        AND 1 = row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, quality_run_id DESC)
), held_then AS (
    SELECT source_file_id, source_row_number FROM rejected_records JOIN quality_rules USING (rule_id)
    WHERE blocking AND detected_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), versions AS (
    SELECT 'fact_enrollment' AS fact_name, 'enrollment|' || enrollment_id AS id, *
    FROM staged_enrollments
    UNION ALL BY NAME
    SELECT 'fact_daily_attendance' AS fact_name,
        concat_ws('|', 'attendance', student_id, school_id, instructional_date) AS id, *
    FROM staged_attendance
    UNION ALL BY NAME
    SELECT 'fact_assessment' AS fact_name, 'assessment|' || assessment_event_id AS id, *
    FROM staged_assessments
), first_build AS (
    SELECT fact_name, md5('demo-salt|' || id) AS fact_key, run_id, source_file_id, source_row_number
    FROM versions
    JOIN load_runs USING (run_id)
    SEMI JOIN passed_then USING (run_id)
    SEMI JOIN source_files USING (source_file_id)
    ANTI JOIN held_then USING (source_file_id, source_row_number)
    WHERE started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (PARTITION BY id
        ORDER BY started_at DESC, recorded_at DESC, source_file_id DESC, source_row_number DESC)
)
SELECT fact_name, fact_key, coalesce(b.run_id, a.run_id) AS run_id,
    coalesce(b.source_file_id, a.source_file_id) AS source_file_id,
    coalesce(b.source_row_number, a.source_row_number) AS source_row_number,
    CASE WHEN a.run_id IS NULL THEN 'inserted' WHEN b.run_id IS NULL THEN 'retained'
        WHEN a.source_file_id = b.source_file_id AND a.source_row_number = b.source_row_number
        THEN 'unchanged' ELSE 'updated' END AS change
FROM first_build a FULL JOIN fact_rows b USING (fact_name, fact_key)
