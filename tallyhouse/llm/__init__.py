"""Text preprocessing for language-model training: archiving, filtering, scoring, packing, sharding.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Null text is
treated as an empty string throughout. Nothing else in the library depends on this package.
"""
