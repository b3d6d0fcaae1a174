"""String cleaning functions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name so that it is a valid identifier even if it contains spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def keep_alphanumeric(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits, preserving case."""
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_before(text: Column | str, delimiter: str) -> Column:
    """Return the text before the first `delimiter`, or the whole text if there is none.

    The result is stripped of whitespace, and an empty result becomes null.
    """
    return empty_to_null(strip(F.substring_index(text, delimiter, 1)))


def matches_ignore_case(text: Column | str, pattern: str) -> Column:
    """Return whether the regex matches anywhere in the text, ignoring ASCII case. Null text returns false."""
    return F.coalesce(F.regexp_like(text, F.lit(f"(?i){pattern}")), F.lit(False))


def pad_right(text: Column | str, width: int) -> Column:
    """Right-pad with spaces to `width` code points. Unlike `rpad`, this never truncates longer text."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")
