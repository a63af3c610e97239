"""Readers and writers for catalogs, logs, dictionaries, corpora and models."""
