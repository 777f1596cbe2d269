SELECT
    post_id,
    CASE
        WHEN unique_words = 0 THEN 'blank'
        WHEN regexp_matches(post_text, '[^\x00-\x7F]') THEN 'non_ascii'
        WHEN unique_words > 840 THEN 'out_of_range'
        ELSE 'ok'
    END AS status,
    unique_words
FROM (SELECT *, len(list_distinct(word_list)) AS unique_words FROM feed)
