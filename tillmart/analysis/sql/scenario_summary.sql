SELECT * FROM $scenario_totals
