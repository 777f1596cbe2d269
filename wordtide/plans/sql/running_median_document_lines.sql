WITH
split AS (SELECT doc_id, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS line_list FROM documents),
lines AS (SELECT doc_id, generate_subscripts(line_list, 1) AS line_no, unnest(line_list) AS line FROM split),
numbered AS (
    SELECT
        row_number() OVER (ORDER BY doc_id, line_no) AS id, doc_id, line_no,
        len(list_distinct(regexp_extract_all(line, '[^ \t-\r]+'))) AS unique_words
    FROM lines
)
SELECT id, doc_id, line_no, median(unique_words) OVER (ORDER BY id) AS running_median
FROM numbered
WHERE unique_words > 0
