"""Readers and writers: the input tables, inbox CSV files and the stored layers."""
