"""Text helpers: trimming, delimited-line splitting and encoding repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a text: the white space of Java's \s
# (space, tab, line feed, vertical tab, form feed, carriage return), the
# no-break space U+00A0 and the byte-order mark U+FEFF.
_EDGE_WS = " \t\n\u000b\f\r\u00A0\uFEFF"


def strip_ws(col: Column) -> Column:
    """Trim white space at both ends (Spark's ``trim`` removes only spaces).

    ``btrim`` with an explicit character set avoids a regular expression per
    value and stays inside generated code.
    """
    return F.btrim(col, F.lit(_EDGE_WS))


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), r"\r$", "")


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a delimited line into fields; separators inside double quotes do not count.

    Surrounding quotes are removed from each field and doubled quotes inside a
    quoted field become one quote.
    """
    pattern = sep + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    quoted = F.transform(F.split(line, pattern, -1), lambda f: F.when(
        f.rlike(r'^".*"$'),
        F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')).otherwise(f))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, sep, -1))


def field(fields: Column, index: int) -> Column:
    """Field by 0-based position, null when the row is shorter."""
    return F.try_element_at(fields, F.lit(index + 1))


def has_mojibake(text: Column) -> Column:
    return text.contains("Ã") | text.contains("Â")


def repair_latin1(text: Column) -> Column:
    """UTF-8 text that was decoded as Latin-1, decoded again correctly.

    The repair applies only to text showing the tell-tale Ã or Â, made only of
    Latin-1 characters, whose Latin-1 bytes form valid UTF-8; any other text is
    returned unchanged.
    """
    latin1_only = ~text.rlike(r"[^\u0000-ÿ]")
    decoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.when(has_mojibake(text) & latin1_only & decoded.isNotNull(), decoded).otherwise(text)


# Unit text that labels may carry before or after their words.
_UNITS = r"(?:in\s+)?(?:\((?:Tsd\.|Mio\.|1000)?\s*(?:EUR|Euro|km|%|Anzahl)\)|(?:Tsd\.|Mio\.|1000)\s*EUR|EUR\s+1000)"
UNIT_TEXT = rf"^\s*{_UNITS}\s+|\s+{_UNITS}\s*$"


def clean_label(label: Column) -> Column:
    """A label in full length without unit text, trimmed; a missing or empty one is ``Unknown``."""
    t = strip_ws(F.regexp_replace(strip_ws(label), UNIT_TEXT, ""))
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(t)
