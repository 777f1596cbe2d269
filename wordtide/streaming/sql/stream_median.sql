SELECT
    if(grouping(lang) = 1, 'all', 'lang') AS grain, lang, count(*) AS posts,
    median(unique_words) AS median_unique_words
FROM lengths
GROUP BY ROLLUP (lang)
HAVING count(*) > 0
