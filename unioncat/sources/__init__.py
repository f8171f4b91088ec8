"""Readers: catalogue tables, harvested feed pages, page archives, title lists."""
