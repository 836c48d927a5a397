"""Operators that prepare language-model training data from tables of documents, pages and vectors."""
