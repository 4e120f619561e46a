"""Readers of landed tables and parsers of their JSON payloads."""
