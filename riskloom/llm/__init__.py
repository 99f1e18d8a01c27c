"""Text corpus preprocessing for language model training.

Includes filtering (``url_filter``, ``quality``, ``toxicity``, ``pii``), deduplication (``simhash``,
``fingerprints``), tokenisation (``bpe``, ``token_counts``, ``packing``) and web archives
(``warc``). ``jobs`` runs each of them on a data folder.

Unless documented otherwise, all operators handle edge cases the same way. Null text is treated as
empty, and long texts are never truncated. Duplicate rows get identical results, and empty input
produces empty output. Other columns pass through unless overwritten by an output column of the
same name.
"""
