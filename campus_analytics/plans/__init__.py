"""Composite jobs: highlights, metric table, report document and question answering."""
