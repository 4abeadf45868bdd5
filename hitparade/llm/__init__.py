"""Operators and jobs that turn crawled text into language-model training data."""
