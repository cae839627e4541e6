"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``jobs`` applies them to stored tables. Documents have an
integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and long text is never truncated;
- an empty input produces an empty result with the usual schema;
- other columns pass through regardless of name, except that an output column overwrites an input
  column of the same name.
"""
