"""Column expressions shared by the operators."""

from grantloom.functions.ids import EDGE_TYPES, NODE_LABELS, NODE_PREFIXES, node_id, term_curie
from grantloom.functions.nulls import NULL_TOKENS, is_usable, normalize_nulls, null_if_token
from grantloom.functions.text import (annotatable, clean_text, flatten_newlines, is_blank,
                                      newline_escape, strip_whitespace, tokens)

__all__ = [
    "EDGE_TYPES", "NODE_LABELS", "NODE_PREFIXES", "NULL_TOKENS", "annotatable", "clean_text",
    "flatten_newlines", "is_blank", "is_usable", "newline_escape", "node_id", "normalize_nulls",
    "null_if_token", "strip_whitespace", "term_curie", "tokens",
]
