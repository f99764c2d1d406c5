SELECT * EXCLUDE (errors) FROM $project_duplicate_records WHERE errors IS NULL
