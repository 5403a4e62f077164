"""Operators that turn raw web pages and documents into training data for language models."""
