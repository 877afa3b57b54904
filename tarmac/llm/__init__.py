"""Operators that prepare text for language-model training: mixing, encoding, near duplicates,
toxicity, repeated passages, web address filters, language, quality, chat and benchmark leaks."""
