-- uses: fact_daily_attendance, enrollment_periods, latest_validations
WITH pairs AS (
    SELECT p.school_year, m.district_key, school_key, p.grade_level, minutes_attended,
        unnest([
            {dataset: 'attendance', run_id: m.run_id, source_file_id: m.source_file_id,
                record: daily_attendance_key},
            {dataset: 'enrollments', run_id: p.run_id, source_file_id: p.source_file_id,
                record: enrollment_key}], recursive := true)
    FROM fact_daily_attendance m JOIN enrollment_periods p USING (student_key, school_key)
    WHERE instructional_date BETWEEN entry_date AND coalesce(exit_date, instructional_date)
)
SELECT school_year, district_key, school_key, grade_level, dataset, pairs.run_id, source_file_id,
    object_path, sha256_checksum, quality_run_id, count(DISTINCT record) AS record_count,
    count(*) AS pair_count, sum(minutes_attended)::BIGINT AS minutes_attended
FROM pairs JOIN latest_validations USING (run_id) JOIN source_files USING (source_file_id)
GROUP BY ALL
