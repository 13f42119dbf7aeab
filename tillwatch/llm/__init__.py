"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, tokenization and packing."""
