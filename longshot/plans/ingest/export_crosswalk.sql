SELECT results_name, stats_name FROM name_crosswalk
