"""Operators that prepare text corpora for training language models.

Documents are DataFrames with `doc_id` and `text` columns. Unless documented otherwise:

- other columns pass through, and an output column replaces an input column of the same name;
- null text is treated as empty, and text is never truncated;
- rows with the same `doc_id` and `text` count as one document, and each gets that document's result;
- where `doc_id` determines which data is retained, rows with a null `doc_id` pass through
  unchanged and do not affect other rows;
- empty input produces empty output.
"""
