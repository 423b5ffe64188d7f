SELECT * FROM job_runs_upsert
