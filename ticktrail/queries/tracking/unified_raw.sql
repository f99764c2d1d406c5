SELECT * FROM $project_messages LEFT JOIN $status_flat_raw USING (message_uuid)
