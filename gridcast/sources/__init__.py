"""Readers for stored tables and parsers for landed feed documents."""
