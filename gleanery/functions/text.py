"""Text tokenization and phrase extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only space, tab, line feed, carriage return and form feed separate words.
SEPARATORS = r" \t\n\r\f"
WORD_PATTERN = f"[^{SEPARATORS}]+"
# Captures the term after a prefix such as "i feel". Punctuation stays part of the term.
PHRASE_TERM_PATTERN = r"([a-z',.?!#]+)"
FEELING_PREFIX = "i feel"


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving case and punctuation."""
    return F.array_remove(F.split(text, f"[{SEPARATORS}]"), "")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase words."""
    return split_words(F.lower(text))


def build_prefix_pattern(prefix: str = FEELING_PREFIX) -> str:
    """Build a regex for a literal prefix, one space and a term. No word boundary is required."""
    return rf"\Q{prefix.lower()}\E {PHRASE_TERM_PATTERN}"


FEELING_PATTERN = build_prefix_pattern()


def extract_phrases(text: Column | str, pattern: str = FEELING_PATTERN) -> Column:
    """Extract the first capture group of every match in the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)


def extract_uri_host(text: Column | str) -> Column:
    """Return the lowercased host after the first ``://``, or an empty string if there is none."""
    return F.lower(F.regexp_extract(text, "://([^/:?#]*)", 1))
