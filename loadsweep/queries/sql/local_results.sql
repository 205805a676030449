SELECT * EXCLUDE (pick) FROM results_by_pick WHERE pick = 'first'
