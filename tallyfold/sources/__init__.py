"""Readers for raw line tables and parsers into typed examples."""
