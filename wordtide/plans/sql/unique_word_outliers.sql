SELECT *, median(abs(unique_words - lang_median)) OVER (PARTITION BY lang) AS lang_mad
FROM (SELECT post_id, lang, unique_words, median(unique_words) OVER (PARTITION BY lang) AS lang_median FROM lengths)
QUALIFY abs(unique_words - lang_median) > 5 * greatest(lang_mad, 1)
