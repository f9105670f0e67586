"""Operators that turn a raw text corpus into training data for language models.

They filter, deduplicate, tokenize, pack and format documents, and search embeddings. The rest of the library
doesn't depend on this subpackage.
"""

from orderledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
