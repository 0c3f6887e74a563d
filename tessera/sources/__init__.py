"""Readers of the raw inputs: source tables, identity pages, form CSV pages and JDBC."""
