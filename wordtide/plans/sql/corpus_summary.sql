SELECT
    (SELECT count(*) FROM posts) AS input_rows,
    (SELECT count(*) FROM feed) AS posts,
    (SELECT count(*) FROM feed WHERE len(word_list) = 0) AS blank_posts,
    coalesce(sum(cnt), 0)::BIGINT AS words,
    count(*) AS vocabulary,
    coalesce(max(length(word)), 0) AS word_width,
    coalesce(length(max(cnt)::VARCHAR), 0) AS count_width,
    (SELECT coalesce(max(unique_words), 0) FROM lengths) AS max_unique_words
FROM word_counts
