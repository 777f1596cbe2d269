"""Data sources for posts: stored tables, text files, streaming feeds and replays of stored feeds."""
