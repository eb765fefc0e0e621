"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables. All
operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Input columns are selected by name. Extra columns are ignored, regardless of their names.
- Row-wise operators return one row per input row, regardless of its id. Operators that compare or
  combine rows first apply ``corpus.deduplicate_by_id``.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
