"""Operators that turn raw text into training data: tokens, filters, near duplicates, scores and archives."""
