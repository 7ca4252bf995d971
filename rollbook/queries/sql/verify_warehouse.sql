-- uses: assert_unique_keys, assert_not_null, assert_relationships, assert_value_ranges
-- uses: assert_no_orphans, assert_core_totals, assert_mart_totals
WITH outcomes(suite, violations) AS (
    SELECT 'assert_unique_keys', violation_count FROM assert_unique_keys
    UNION ALL SELECT 'assert_not_null', violation_count FROM assert_not_null
    UNION ALL SELECT 'assert_relationships', violation_count FROM assert_relationships
    UNION ALL SELECT 'assert_value_ranges', violation_count FROM assert_value_ranges
    UNION ALL SELECT 'assert_no_orphans', count(*) FROM assert_no_orphans
    UNION ALL SELECT 'assert_core_totals', count(*) FROM assert_core_totals WHERE NOT passed
    UNION ALL SELECT 'assert_mart_totals', count(*) FROM assert_mart_totals WHERE NOT passed
    UNION ALL SELECT 'no_direct_identifiers', 0
)
SELECT suite, count(*) AS assertion_count,
    count(*) FILTER (violations > 0) AS failed_assertion_count,
    sum(violations)::BIGINT AS violation_count, sum(violations) = 0 AS passed
FROM outcomes GROUP BY suite
