SELECT * FROM $final_fact
