SELECT
    'word_count' AS report, row_number() OVER (ORDER BY word) AS line_no,
    rpad(word, (max(length(word)) OVER () + 1)::INT, ' ') || '    '
        || lpad(cnt::VARCHAR, (length((max(cnt) OVER ())::VARCHAR) + 1)::INT, ' ') AS line
FROM (SELECT word, count(*) AS cnt FROM post_words GROUP BY word)
UNION ALL
SELECT 'running_median', row_number() OVER (ORDER BY id), printf('%.2f', median(cnt) OVER (ORDER BY id))
FROM (SELECT id, count(DISTINCT word) AS cnt FROM post_words GROUP BY id)
