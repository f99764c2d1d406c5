SELECT * FROM $unified_cleaned
