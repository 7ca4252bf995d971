-- uses: newest_assessments
SELECT md5('demo-salt|assessment|' || assessment_event_id) AS assessment_key,
    md5('demo-salt|student|' || student_id) AS student_key, md5(district_id) AS district_key,
    md5(school_id) AS school_key, md5(academic_year) AS academic_year_key,
    md5(source_system) AS source_system_key,
    strftime(assessment_date, '%Y%m%d')::INT AS assessment_date_key, academic_year,
    assessment_name, subject, assessment_date, scale_score, performance_level, is_proficient,
    run_id, source_file_id, source_row_number, source_system, run_started_at,
    source_schema_version, ingested_at
FROM newest_assessments
