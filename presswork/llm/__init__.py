"""Operators that prepare raw text, pages and vectors as training data for language models.

Each module holds one operator: a function from DataFrame to DataFrame with its parameters,
and a thin job of ``(spark, source_dir)`` that applies it to a whole table.

- ``minhash``: groups of near-duplicate documents.
- ``line_dedup``: passages of several lines that repeat across documents.
- ``embedding_dedup``: groups of near-duplicate vectors.
- ``secrets``: credentials in text, told apart by who owns the copies.
- ``pii``: personal data in text.
- ``decontaminate``: documents that hold text of a benchmark.
- ``language``: the language of a text.
- ``bpe``: encoding to and decoding from the ids of a public tokenizer.
- ``html``: the main text of web pages.
- ``fixity``: WARC archives and an audit of their replicas.
- ``conversations``: repair of chat turns that are blank, repeated, cut off or out of order.
- ``fingerprints``: sketches of texts that compare and merge whatever the lengths.
- ``filter_audit``: what text filters remove in every order they could run in.

``textblock``, ``components`` and ``models`` hold what several operators share.
"""
