"""Readers of landed tables and pages, and writers of published outputs."""
