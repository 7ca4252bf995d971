-- uses: fact_daily_attendance
SELECT daily_attendance_key, instructional_date, attendance_status, minutes_attended, recorded_at,
    run_id, source_file_id, source_row_number
FROM fact_daily_attendance
