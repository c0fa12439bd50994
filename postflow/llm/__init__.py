"""Operators that prepare text for language-model training: counting and encoding tokens,
filtering, deduplicating, redacting and packing documents, and repairing chats."""
