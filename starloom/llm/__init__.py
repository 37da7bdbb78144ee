"""Corpus preparation for language model training: scoring, filtering, deduplication and packing.

Nothing else in the library imports this package. Its operators follow these conventions:

* Operators that score or flag rows return every input row, including duplicates, with result columns added.
  A result column overwrites an input column of the same name; all other columns pass through unchanged.
* Texts are never truncated. An empty input produces an empty result with the usual schema.
* Intermediate results are written to the shared checkpoint directory, so jobs tolerate executor loss.
"""
