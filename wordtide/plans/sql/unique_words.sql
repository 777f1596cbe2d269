SELECT post_id, words, unique_words FROM lengths
