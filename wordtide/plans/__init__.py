"""Analytical queries over a feed of posts. Each function takes the raw feed, including duplicates."""
