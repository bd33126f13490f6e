"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

* Documents are rows with a ``doc_id`` and a ``text``. Null text is treated as an empty string.
* Duplicate ids and rows are allowed. A report has one row per input row, including duplicates, and
  ignores extra columns. A filter preserves the input columns, whatever their names.
* An empty input produces an empty result with the usual schema.
* A task holds a bounded amount of text in memory at a time, or one document if that is larger.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""

from rainledger.session import register_pickle_by_value

register_pickle_by_value(__name__)
