"""Models trained on word counts: frequency laws, hashtags, topics, word similarity and bot detection."""
