-- uses: gate_results
SELECT * EXCLUDE (table_name) FROM gate_results WHERE table_name = 'age_profile_gold'
