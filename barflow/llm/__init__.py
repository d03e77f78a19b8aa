"""Text and embedding preprocessing for language model training.

Text operators expect an integer ``doc_id`` and a ``text`` column; vector operators expect an
integer ``vec_id`` and an ``embedding`` column. Nothing else in barflow depends on this package.
"""
