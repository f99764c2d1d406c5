SELECT id, content, uuid, direction, errors FROM $duplicate_candidates WHERE errors IS NOT NULL
