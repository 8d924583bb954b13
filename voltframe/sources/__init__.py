"""Readers and writers for landed tables, export files, payloads and documents."""
