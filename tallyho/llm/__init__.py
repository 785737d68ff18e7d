"""Text preparation for language-model training data: cleaning,
de-duplication, decontamination, tokenizing and formatting."""
