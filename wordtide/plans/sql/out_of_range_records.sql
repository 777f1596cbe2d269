SELECT post_id, unique_words, 'Value ' || unique_words || ' is out of range [0, 840].' AS message
FROM lengths
WHERE unique_words > 840
