SELECT * REPLACE ($text_integer(id) AS id) FROM messages_staged
