"""Relational building blocks: row numbering, reshaping, checks, graphs and publishing."""
