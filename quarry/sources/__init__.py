"""Readers, validators, parsers and writers of the raw text formats."""
