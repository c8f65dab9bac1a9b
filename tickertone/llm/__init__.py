"""Text corpus preparation for LLM training: filtering, deduplication, search and packing."""
