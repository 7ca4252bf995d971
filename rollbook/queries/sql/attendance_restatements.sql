-- uses: trusted_positions
WITH marks AS (
    SELECT school_id, instructional_date,
        list({'status': attendance_status, 'minutes': minutes_attended::BIGINT}
            ORDER BY run_started_at, recorded_at, source_file_id, source_row_number) AS versions,
        make_timestamp(epoch_us(min(run_started_at)))::DATE AS first_sent
    FROM staged_attendance NATURAL JOIN trusted_positions
    GROUP BY student_id, school_id, instructional_date
)
SELECT md5(school_id) AS school_key, date_trunc('month', instructional_date)::DATE AS month_start,
    count(*) AS mark_count,
    count(*) FILTER (len(versions) > 1) AS resent_marks,
    count(*) FILTER (versions[1] != versions[-1]) AS changed_marks,
    sum(versions[-1].minutes - versions[1].minutes)::BIGINT AS minutes_change,
    count(*) FILTER (first_sent - instructional_date > 30) AS late_marks
FROM marks GROUP BY ALL
