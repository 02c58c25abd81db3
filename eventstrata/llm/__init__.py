"""Operators for preparing language-model training text: counting, mixing, scoring, de-duplicating."""
