"""Text normalisation for exported ids and labels.

Exports come from CSV files and carry padding (including the ideographic
space U+3000), empty strings and ``.0`` suffixes on numeric ids.  Spark's
one-argument ``trim`` only removes ASCII spaces, so white space is stripped
with ``btrim`` over the explicit set of Unicode white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    c = _col(c)
    last = F.substring(c, -1, 1)
    # Between visible ASCII characters there is nothing to strip, and comparing two characters is much faster than ``btrim``.
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WS_CHARS)))


def blank_to_null(c: Column | str) -> Column:
    """Trim, then turn an empty string into null."""
    return F.nullif(trim_ws(c), F.lit(""))


def clean_id(c: Column | str) -> Column:
    """Normalised identifier: trimmed, empty as null."""
    return blank_to_null(c)


def clean_page_id(c: Column | str) -> Column:
    """Normalised product page id: trimmed, one trailing ``.0`` removed, empty as null."""
    page = trim_ws(c)
    whole = F.when(page.endswith(".0"), F.substring(page, F.lit(1), F.length(page) - 2)).otherwise(page)
    return F.nullif(whole, F.lit(""))


def lower_trim(c: Column | str) -> Column:
    """Trimmed and lower-cased text, as used for behaviour names."""
    return F.lower(trim_ws(c))
