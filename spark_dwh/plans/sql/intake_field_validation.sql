-- Stripped intake answers with the phone and region checks.
WITH m AS (SELECT DISTINCT ON (message_id) message_id,
             regexp_replace(text, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped
           FROM chat_messages WHERE chat = 'care')
SELECT message_id, stripped, regexp_full_match(stripped, '\+[0-9]+') AS phone_ok,
       CASE WHEN regexp_full_match(stripped, '\+?[0-9]+') AND TRY_CAST(stripped AS BIGINT) > 0
            THEN TRY_CAST(stripped AS BIGINT) END AS region_id
FROM m
