"""Text corpus preparation for language model training: filtering, deduplication, archiving, search and tokenization."""
