SELECT unique_words, count(*) AS freq FROM lengths GROUP BY unique_words
