"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000-U+200A), line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's plain trim only strips spaces)."""
    return F.trim(col, F.lit(UNICODE_WHITESPACE))


def clean_upper(col: Column) -> Column:
    """Trimmed, upper-cased text with full case mapping (ß becomes SS)."""
    return F.upper(unicode_trim(col))
