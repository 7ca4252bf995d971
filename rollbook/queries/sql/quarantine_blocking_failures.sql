-- uses: all_failures
WITH entries AS (
    SELECT DISTINCT run_id, rule_code, source_file_id, source_row_number,
        if(source_file_id IS NULL, target, NULL) AS missing_name,
        EXISTS (
            SELECT 1 FROM rejected_records q JOIN quality_rules r USING (rule_id)
            WHERE r.rule_code = x.rule_code AND q.source_file_id = x.source_file_id
                AND q.source_row_number = x.source_row_number
        ) AS held
    FROM all_failures x WHERE rule_code != 'PIPE-001'
)
SELECT run_id, rule_code, count(*) AS entry_count, count(*) FILTER (held) AS held_count,
    count(*) FILTER (NOT held) AS added_count
FROM entries GROUP BY ALL
