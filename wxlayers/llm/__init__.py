"""Operators that turn raw documents into training data for language models.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to the stored tables.
"""
