SELECT *, CASE direction WHEN 'inbound' THEN masked_from_addr
                         WHEN 'outbound' THEN masked_addressees END AS user_addr
FROM $clean_messages
WHERE inserted_at IS NOT NULL
