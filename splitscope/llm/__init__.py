"""Preparing text for language-model training: filtering, de-duplication, extraction, scoring, tokens.

Each module holds one operator of plain DataFrames; ``jobs`` applies them to
stored tables. Nothing outside this package imports it.
"""
