WITH content AS (SELECT lang, lower(trim(word, '!"$%&''()*+,-./:;<=>?[\]^_`{|}~')) AS word FROM tokens)
SELECT word, count(*) AS cnt
FROM content
WHERE word <> '' AND NOT EXISTS (
    SELECT 1 FROM stop_words AS stop
    WHERE lower(stop.word) = content.word AND (stop.lang IS NULL OR stop.lang = content.lang)
)
GROUP BY word
