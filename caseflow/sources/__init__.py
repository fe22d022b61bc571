"""Readers: operational tables, lookup sheets, landed files, form submissions, web pages."""
