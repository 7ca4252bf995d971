-- The 18 rules with their severity and whether they block.
SELECT rule_code,
    CASE WHEN rule_code IN ('STU-001', 'ATT-001', 'ATT-006', 'ASM-001', 'PIPE-002') THEN 'critical'
        WHEN rule_code = 'PIPE-001' THEN 'warning' ELSE 'error' END AS severity,
    rule_code != 'PIPE-001' AS blocking
FROM unnest([
    'STU-001', 'STU-002', 'STU-003', 'ENR-001', 'ENR-002', 'ENR-003', 'ATT-001', 'ATT-002',
    'ATT-003', 'ATT-004', 'ATT-005', 'ATT-006', 'ATT-007', 'ASM-001', 'ASM-002', 'PIPE-001',
    'PIPE-002', 'PIPE-003'
]) AS codes(rule_code)
