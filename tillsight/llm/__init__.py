"""Operators that turn raw text, web pages and chat logs into language-model training data.

Nothing else in the library imports this package. A *document* is a row with ``doc_id`` and
``text``; predefined queries over a directory of tables are in :mod:`tillsight.llm.queries`.
"""
