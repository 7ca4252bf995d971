-- uses: staged_rows
WITH students AS (
    SELECT run_id, sum(minutes_attended) AS attended, 420 * count(*) AS possible
    FROM staged_attendance GROUP BY run_id, student_id
), fractions(run_id, rate, part, whole) AS (
    SELECT run_id, 'attendance', sum(attended), sum(possible) FROM students GROUP BY run_id
    UNION ALL
    SELECT run_id, 'chronic', count(*) FILTER (10 * (possible - attended) >= possible), count(*)
    FROM students GROUP BY run_id
    UNION ALL
    SELECT run_id, 'proficiency',
        count(*) FILTER (performance_level IN ('meets_standard', 'exceeds_standard')), count(*)
    FROM staged_assessments GROUP BY run_id
), rates AS (
    SELECT run_id, rate, round_even(part * 1000000 / whole, 0) / 1000000 AS share FROM fractions
)
SELECT run_id,
    count(*) FILTER (dataset = 'students') AS student_count,
    count(*) FILTER (dataset = 'enrollments') AS enrollment_count,
    count(*) FILTER (dataset = 'assessments') AS assessment_event_count,
    coalesce((SELECT share FROM rates r WHERE r.run_id = s.run_id AND rate = 'attendance'), 0)
        AS attendance_rate,
    coalesce((SELECT share FROM rates r WHERE r.run_id = s.run_id AND rate = 'chronic'), 0)
        AS chronic_absence_rate,
    coalesce((SELECT share FROM rates r WHERE r.run_id = s.run_id AND rate = 'proficiency'), 0)
        AS assessment_proficiency_rate
FROM staged_rows s GROUP BY run_id
