"""Text expressions: white-space stripping, line splitting, number printing, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed around short fields: ASCII white space, the C0 separators
# and the Unicode space characters (as Python's str.strip treats them).
WHITE_SPACE_CHARS = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
                     "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# Leading or trailing white space, Unicode white space included.
_EDGE_WS = r"(?U)^\s+|\s+\z"
# Any of the three line-break conventions.
LINE_BREAK_REGEX = r"\r\n|\r|\n"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, including Unicode spaces and line breaks."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True for NULL or text made only of white space."""
    return c.isNull() | (strip_ws(c) == "")


def split_lines(c: Column) -> Column:
    """Array of lines, breaking at CRLF, CR or LF."""
    return F.split(c, LINE_BREAK_REGEX, -1)


def num_text(x: Column) -> Column:
    """Shortest decimal text of an already rounded double with at least one decimal digit.

    ``10.0``, ``2.43``, ``165.1``; large values are printed in plain notation
    (``12345678.5``) rather than Spark's ``1.2345678E7``.
    """
    plain = F.regexp_replace(x.cast("decimal(38,2)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    small = (F.abs(x) < F.lit(1e7)) & ((F.abs(x) >= F.lit(1e-3)) | (x == F.lit(0.0)))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(small, x.cast("string")).otherwise(plain)


def int_text(x: Column) -> Column:
    """Integer text of a count."""
    return x.cast("bigint").cast("string")


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` so that interpolated text cannot inject markup."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#x27;"))
