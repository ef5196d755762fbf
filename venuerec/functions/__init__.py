"""Column expressions: review tokenizers, stop words and type-checked JSON fields."""
