"""Text corpus preprocessing for language model training: extract, filter, deduplicate, score, tokenize and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They follow the conventions below, and
each module documents how these apply to its output.

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Ids may be duplicated or null. When selecting the smallest id, nulls sort last.
- Other columns may have any name. Columns added by an operator overwrite existing columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
