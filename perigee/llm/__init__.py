"""Preparation of language-model training data: documents, chats and embeddings.

Nothing else in the library imports this subpackage.
"""
