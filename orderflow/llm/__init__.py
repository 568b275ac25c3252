"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and storage.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Every row is treated as
a document, including duplicate rows and rows with a null id, and null text is treated as empty. Additional columns
may have any name. Each text must fit in a task's memory.
"""

from orderflow.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
