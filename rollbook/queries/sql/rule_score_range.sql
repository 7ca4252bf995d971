SELECT run_id, source_file_id, source_row_number, 'ASM-002' AS rule_code, scale_score
FROM staged_assessments WHERE scale_score NOT BETWEEN 0 AND 100
