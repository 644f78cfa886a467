"""Readers for the feed tables, saved HTTP responses and external JDBC tables."""
