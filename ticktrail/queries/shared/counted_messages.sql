SELECT * FROM $project_messages LEFT JOIN $status_counts_conditional USING (message_uuid)
