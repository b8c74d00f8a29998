"""Operators that prepare text, conversations and embeddings for training language models.

The rest of the library does not depend on this package. See ``README.md`` in this folder.
"""

from marketmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
