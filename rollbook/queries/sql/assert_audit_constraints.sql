-- uses: staged_rows
WITH outcomes(table_name, check_name, ok) AS (
    SELECT 'load_runs', 'counts',
        records_discovered >= 0 AND records_loaded >= 0 AND records_rejected >= 0
    FROM load_runs
    UNION ALL SELECT 'source_files', unnest(['counts', 'checksum', 'run_link']), unnest([
        file_size_bytes >= 0 AND row_count >= 0,
        length(sha256_checksum) = 64,
        run_id IN (SELECT run_id FROM load_runs)])
    FROM source_files
    UNION ALL SELECT 'staged_' || dataset, unnest(['row_number', 'run_link', 'file_link']), unnest([
        source_row_number >= 1,
        run_id IN (SELECT run_id FROM load_runs),
        source_file_id IN (SELECT source_file_id FROM source_files)])
    FROM staged_rows
    UNION ALL SELECT 'rejected_records', unnest(['row_number', 'severity', 'file_link']), unnest([
        source_row_number >= 0,
        severity IN ('info', 'warning', 'error', 'critical'),
        source_file_id IS NULL OR source_file_id IN (SELECT source_file_id FROM source_files)])
    FROM rejected_records
    UNION ALL SELECT 'quality_rules', 'severity',
        severity IN ('info', 'warning', 'error', 'critical')
    FROM quality_rules
    UNION ALL SELECT 'source_systems', 'category', data_category IN ('synthetic', 'public')
    FROM source_systems
    UNION ALL SELECT 'quality_runs', 'run_link', run_id IN (SELECT run_id FROM load_runs)
    FROM quality_runs
), checks AS (
    SELECT table_name, unnest(names) AS check_name FROM (VALUES
        ('load_runs', ['counts']),
        ('source_files', ['counts', 'checksum', 'run_link']),
        ('staged_students', ['row_number', 'run_link', 'file_link']),
        ('staged_enrollments', ['row_number', 'run_link', 'file_link']),
        ('staged_attendance', ['row_number', 'run_link', 'file_link']),
        ('staged_assessments', ['row_number', 'run_link', 'file_link']),
        ('rejected_records', ['row_number', 'severity', 'file_link']),
        ('quality_rules', ['severity']),
        ('source_systems', ['category']),
        ('quality_runs', ['run_link'])
    ) AS listed(table_name, names)
)
SELECT table_name, check_name, count(outcomes.table_name) AS checked_count,
    count(*) FILTER (NOT ok) AS violation_count
FROM checks LEFT JOIN outcomes USING (table_name, check_name) GROUP BY ALL
