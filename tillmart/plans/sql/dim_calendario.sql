SELECT * FROM $dim_calendar
