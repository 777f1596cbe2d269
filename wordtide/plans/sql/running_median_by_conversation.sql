SELECT DISTINCT
    conv_id, turn, count(*) OVER so_far AS messages, median(unique_words) OVER so_far AS running_median
FROM (SELECT *, len(list_distinct(regexp_extract_all(text, '[^ \t-\r]+'))) AS unique_words FROM conversations)
WHERE turn IS NOT NULL AND unique_words > 0
WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn)
