"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

Documents are rows with `doc_id` and `text` columns. Operators that return documents pass all other columns through,
overwriting only those that share a name with an output column.
"""

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)
