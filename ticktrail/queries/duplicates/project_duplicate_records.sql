SELECT * REPLACE (NULL::VARCHAR AS duplicate_group) FROM $duplicate_candidates
