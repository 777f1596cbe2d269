SELECT
    ['date_lang', 'date', 'lang', 'all'][grouping(post_date, lang) + 1] AS grain, post_date, lang,
    count(*) AS posts, sum(words)::BIGINT AS words, len(list_distinct(flatten(list(word_list)))) AS vocabulary,
    median(unique_words) AS median_unique_words
FROM lengths
GROUP BY CUBE (post_date, lang)
HAVING count(*) > 0
