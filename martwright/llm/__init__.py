"""Operators that turn a raw text corpus into training data for language models.

They filter (``toxicity``, ``quality``, ``language_model``), deduplicate (``jaccard``), search
(``neighbours``, ``top_k``), mix (``mixing``) and lay out (``packing``, ``sharding``,
``token_files``) documents. ``queries`` runs each operator on a directory of tables. Nothing else in
the library imports this package.
"""
