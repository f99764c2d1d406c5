SELECT * EXCLUDE (errors) FROM $duplicate_candidates WHERE errors IS NULL
