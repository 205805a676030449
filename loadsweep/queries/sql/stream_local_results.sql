SELECT * FROM local_results
