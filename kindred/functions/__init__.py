"""Column expressions used by the operators; all run inside the JVM."""

from kindred.functions.rating import coded_rating, documented_rating, rating_expr
from kindred.functions.requests import request_sku
from kindred.functions.vectors import is_nonzero_vector

__all__ = [
    "coded_rating",
    "documented_rating",
    "rating_expr",
    "request_sku",
    "is_nonzero_vector",
]
