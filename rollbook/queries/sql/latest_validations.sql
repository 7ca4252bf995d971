SELECT * FROM quality_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, quality_run_id DESC) = 1
