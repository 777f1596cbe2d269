SELECT first_word, second_word, count(*) AS cnt
FROM (SELECT unnest(word_list[:-2]) AS first_word, unnest(word_list[2:]) AS second_word FROM lengths)
GROUP BY ALL
