"""Readers and writers for tables, raw file formats, prepared datasets and encoder weights."""
