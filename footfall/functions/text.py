"""Column expressions for the pages, products, hosts and search terms used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PREFIX = "/p/"


def non_empty(column: str) -> Column:
    """Return true if the string is neither null nor empty."""
    return F.col(column) != ""


def extract_page(url_col: str = "page_url") -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url_col, "?", 1), "#", 1)


def is_product_url(url_col: str = "page_url") -> Column:
    """Return true if the URL points to a product page."""
    return F.col(url_col).startswith(PRODUCT_PREFIX)


def extract_host(url_col: str = "referrer") -> Column:
    """Extract the lowercase host from an absolute URL, or null if there is no host."""
    return F.lower(F.nullif(F.regexp_extract(url_col, "://([^/:?#]*)", 1), F.lit("")))


def normalize_search_term(query_col: str = "search_query") -> Column:
    """Lowercase a search query, then trim and collapse its whitespace."""
    return F.lower(F.trim(F.regexp_replace(query_col, r"[ \t\r\n]+", " ")))
