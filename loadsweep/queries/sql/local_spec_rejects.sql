SELECT run_id, problem FROM local_specs WHERE problem IS NOT NULL
