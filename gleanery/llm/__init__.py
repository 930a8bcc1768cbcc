"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Other columns are ignored, whatever their names. ``drop_*`` filters pass them through unchanged.
- Operators that score each text independently return one row per input row. Operators that compare
  rows need a unique ``doc_id``, so they apply ``corpus.deduplicate_by_id`` first.
- Empty input produces an empty result with the usual schema.
"""
