"""Column expressions for message text and login names."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Return whether `text` contains the literal `phrase`, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(phrase))


def words(text: Column | str) -> Column:
    """Lowercase `text` and tokenize it into runs of Unicode letters, marks and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def normalize_message(text: Column | str) -> Column:
    """Lowercase `text` and trim surrounding spaces so that copy-pasted messages can be matched."""
    return F.trim(F.lower(text))
