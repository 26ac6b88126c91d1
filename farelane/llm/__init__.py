"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, so empty input gives empty output and duplicate rows get identical results.
- A document is identified by its id and text together. Ids may be duplicated or null; null ids sort last.
- An output column overwrites an input column of the same name. Unrelated input columns do not affect the result.
"""
