"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, null IDs are passed through, each input row
(including duplicates) produces one output row, extra columns are ignored regardless of name,
and empty input produces empty output. Texts are never truncated.
"""

from tallyworks.concurrency import register_pickle_by_value

register_pickle_by_value(__name__)
