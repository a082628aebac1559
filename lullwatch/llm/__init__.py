"""Transformations that turn scraped documents into training data for language models.

Document DataFrames have an integer `doc_id` column and a `text` column. Nothing else in the
library imports this package, so its extra dependencies (`tokenizers`, `xxhash`) are optional.
"""
