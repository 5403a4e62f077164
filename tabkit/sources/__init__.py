"""Readers and writers: text lines, CSV, raw CSV exports and saved models."""
