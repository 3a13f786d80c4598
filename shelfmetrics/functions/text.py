"""Catalogue text expressions: normalization, list formatting, ISBN tokens and shelf marks.

The ``*_sql`` functions return SQL strings, so that DataFrames and the installed SQL functions share
one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfmetrics.functions.unicode import strip_accents_sql

# ASCII transliterations for letters that have no Unicode decomposition.
LETTER_TRANSLITERATIONS = {
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ß": "ss",
}

# Apostrophes and square brackets are removed; other punctuation, except & + # @, separates words.
_IGNORED_PUNCTUATION = r"[\x27\u2019\[\]]"
_SEPARATORS = r"[^\p{L}\p{N}&+#@]+"

# An ISBN ends where its qualifier or price begins.
_ISBN_TOKEN = r"^\s*([^\s():.]*)"
ISBN_MAX_LENGTH = 13


def normalize_text_sql(text: str) -> str:
    """Normalize text for comparison: lowercase it, strip accents and punctuation, and collapse whitespace."""
    folded = f"lower({strip_accents_sql(text)})"
    for letter, replacement in LETTER_TRANSLITERATIONS.items():
        folded = f"replace({folded}, '{letter}', '{replacement}')"
    lowercased = f"if(octet_length({text}) > length({text}), {folded}, lower({text}))"
    return f"trim(regexp_replace(regexp_replace({lowercased}, r'{_IGNORED_PUNCTUATION}', ''), r'{_SEPARATORS}', ' '))"


def format_list_sql(values: str, if_empty: str = "''") -> str:
    """Format an array as ``["a","b"]`` with normalized elements. A null array or element yields null."""
    elements = f"transform({values}, element -> {normalize_text_sql('element')})"
    return f"""CASE
        WHEN array_size({values}) = 0 THEN {if_empty}
        WHEN forall({values}, element -> element IS NOT NULL)
            THEN '["' || array_join({elements}, '","') || '"]'
    END"""


def normalized(column: str) -> Column:
    """Normalize a string column for comparison."""
    return expr(normalize_text_sql(column))


def format_list(column: str) -> Column:
    """Format an array column as a bracketed string. An empty array yields an empty string."""
    return expr(format_list_sql(column))


def format_list_or_null(column: str) -> Column:
    """Format an array column for the exported datasets: a bracketed string, or null if it has no values."""
    return expr(format_list_sql(column, if_empty="NULL"))


def isbn_token_sql(text: str) -> str:
    """Extract the leading ISBN token from a catalogue value as entered, without validating it."""
    return f"regexp_extract({text}, r'{_ISBN_TOKEN}', 1)"


def ranked_isbns_sql(indexed_isbns: str, summary_isbns: str | None) -> str:
    """Sort the indexed ISBN tokens longest first, falling back to the summary's tokens if the indexed array is null."""
    if summary_isbns:
        tokens = f"transform({summary_isbns}, listed -> {isbn_token_sql('listed')})"
        indexed_isbns = f"coalesce({indexed_isbns}, filter({tokens}, token -> length(token) <= {ISBN_MAX_LENGTH}))"
    return f"sort_array(transform({indexed_isbns}, token -> struct(-length(token) AS rank, token AS token))).token"


def truncate_text_sql(text: str, max_length: int) -> str:
    """Truncate text to ``max_length`` characters, then remove tabs."""
    return rf"replace(substring({text}, 1, {max_length}), '\t')"


def shelf_mark_sql(*parts: str, first_gap_only: bool = False) -> str:
    """Join the parts with spaces and collapse repeated whitespace (only the first run if ``first_gap_only``)."""
    joined = f"array_join(array({', '.join(parts)}), ' ', '')"
    if first_gap_only:
        return rf"trim(array_join(split({joined}, r'\s{{2,}}', 2), ' '))"
    return rf"trim(regexp_replace({joined}, r'\s{{2,}}', ' '))"


def shelf_mark(*parts: str, first_gap_only: bool = False) -> Column:
    """Build a shelf mark from the given columns. See ``shelf_mark_sql``."""
    return expr(shelf_mark_sql(*parts, first_gap_only=first_gap_only))


def strip_whitespace_sql(text: str) -> str:
    """Strip leading and trailing ASCII whitespace, yielding null if the result is empty."""
    return rf"nullif(btrim({text}, ' \t\n\u000B\u000C\r'), '')"
