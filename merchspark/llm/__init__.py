"""Operators that clean, select, and encode text collections for language-model training."""
