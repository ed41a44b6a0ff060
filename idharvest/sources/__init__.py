"""Readers of the corpus tables and writers of exports and reports."""
