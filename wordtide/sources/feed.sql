-- The shapes of the feed that the SQL definitions share.
WITH
-- One row per post, with its words in order and its times as UTC microseconds.
feed AS (
    SELECT
        post_id, user_id, reply_to_id, lang, post_text,
        epoch_us(posted_at) AS posted_us,
        epoch_us(received_at) AS received_us,
        make_timestamp(epoch_us(posted_at))::DATE AS post_date,
        regexp_extract_all(coalesce(post_text, ''), '[^ \t-\r]+') AS word_list
    FROM (SELECT DISTINCT * FROM posts)
),
-- One row per post with words.
lengths AS (
    SELECT *, len(word_list) AS words, len(list_distinct(word_list)) AS unique_words
    FROM feed
    WHERE len(word_list) > 0
),
-- One row per occurrence of a word.
tokens AS (
    SELECT post_id, user_id, lang, posted_us, received_us, post_date, unnest(word_list) AS word FROM feed
),
word_counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
