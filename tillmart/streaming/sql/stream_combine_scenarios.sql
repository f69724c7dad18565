SELECT * FROM $combine_scenarios
