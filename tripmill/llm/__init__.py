"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

All operators handle edge cases the same way. Null text is treated as an empty string. Each row is
a separate document, even if its ID is null or duplicated. Empty input produces empty output.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
