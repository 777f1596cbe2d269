"""Jobs that generate the word count and running median reports from post text files."""
