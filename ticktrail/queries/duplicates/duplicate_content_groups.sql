SELECT content, count(*) AS message_count
FROM $clean_messages
WHERE $trimmed(content) IS NOT NULL
GROUP BY content
HAVING count(*) > 1
