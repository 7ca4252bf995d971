-- uses: dim_academic_year, dim_date, dim_district, dim_school, dim_source_system, dim_student
-- uses: fact_enrollment, fact_daily_attendance, fact_assessment
-- uses: mart_attendance_summary, mart_chronic_absenteeism, mart_enrollment_trends
-- uses: mart_quality_scorecard, mart_run_health, mart_reporting_readiness
-- Every row of every model as JSON, so that assertions can name their columns as data.
SELECT 'dim_academic_year' AS model_name, to_json(m) AS fields FROM dim_academic_year m
UNION ALL SELECT 'dim_date', to_json(m) FROM dim_date m
UNION ALL SELECT 'dim_district', to_json(m) FROM dim_district m
UNION ALL SELECT 'dim_school', to_json(m) FROM dim_school m
UNION ALL SELECT 'dim_source_system', to_json(m) FROM dim_source_system m
UNION ALL SELECT 'dim_student', to_json(m) FROM dim_student m
UNION ALL SELECT 'fact_enrollment', to_json(m) FROM fact_enrollment m
UNION ALL SELECT 'fact_daily_attendance', to_json(m) FROM fact_daily_attendance m
UNION ALL SELECT 'fact_assessment', to_json(m) FROM fact_assessment m
UNION ALL SELECT 'mart_attendance_summary', to_json(m) FROM mart_attendance_summary m
UNION ALL SELECT 'mart_chronic_absenteeism', to_json(m) FROM mart_chronic_absenteeism m
UNION ALL SELECT 'mart_enrollment_trends', to_json(m) FROM mart_enrollment_trends m
UNION ALL SELECT 'mart_quality_scorecard', to_json(m) FROM mart_quality_scorecard m
UNION ALL SELECT 'mart_run_health', to_json(m) FROM mart_run_health m
UNION ALL SELECT 'mart_reporting_readiness', to_json(m) FROM mart_reporting_readiness m
