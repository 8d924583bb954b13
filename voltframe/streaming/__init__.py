"""Incremental and streaming maintenance of hourly tables from arriving landed data."""
