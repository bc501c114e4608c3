"""Text corpus preparation for language models: extraction, filtering, deduplication and packing."""
