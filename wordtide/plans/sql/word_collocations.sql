WITH pairs AS (
    SELECT first_word, second_word, count(*) AS cnt
    FROM (SELECT unnest(word_list[:-2]) AS first_word, unnest(word_list[2:]) AS second_word FROM lengths)
    GROUP BY ALL
)
SELECT *, ln(cnt / (sum(cnt) OVER same_first * (sum(cnt) OVER same_second / sum(cnt) OVER ()))) AS pmi
FROM pairs
WINDOW same_first AS (PARTITION BY first_word), same_second AS (PARTITION BY second_word)
QUALIFY cnt >= 5
