SELECT word, cnt FROM word_counts
