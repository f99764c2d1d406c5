SELECT * FROM $detect_duplicates
