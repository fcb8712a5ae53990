-- Every requested title once, numbered by its first request.
WITH r AS (SELECT DISTINCT ON (message_id) message_id, sent_at, text FROM chat_messages WHERE chat = 'books'),
f AS (SELECT text AS title, min((sent_at, message_id)) AS first FROM r GROUP BY text)
SELECT row_number() OVER (ORDER BY first) AS book_id, title FROM f
