"""Number dialects of the statistical exports.

The same text means different things in different sources, so each dataset
names its dialect. Every parser returns ``decimal(20,4)`` or null; suppression
marks and junk become null, and a null cell makes no fact.

==================  ==========================================================
``plain``           digits with an optional sign and decimal point, else null
``comma_decimal``   marks are null; all spaces removed; comma is the decimal point
``comma_strict``    like ``comma_decimal`` but inner spaces are kept (so fail)
``mixed``           spaces and no-break spaces removed; with a comma present,
                    points group thousands and the comma is the decimal point
``comma_grouped``   commas and spaces removed (workbook counts ``1,234``)
``integer_grouped`` points group thousands (commuter files ``12.000``)
==================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statwerk.functions.text import strip_ws
from statwerk.model import VALUE_TYPE

# Suppression marks of the statistical offices: dash, point, ellipsis, x,
# slash and en dash, plus the empty cell.
SUPPRESSION_MARKS = ["", "-", ".", "...", "x", "/", "–"]

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_decimal(text: Column) -> Column:
    """Cast text that is a plain number to ``decimal(20,4)``; anything else is null."""
    return F.when(text.rlike(_NUMBER), text.try_cast(VALUE_TYPE))


def plain(text: Column) -> Column:
    return to_decimal(strip_ws(text))


def comma_decimal(text: Column) -> Column:
    t = strip_ws(text)
    t = F.when(t.isin(SUPPRESSION_MARKS), F.lit(None)).otherwise(t)
    t = F.regexp_replace(F.regexp_replace(t, r"[\s\u00A0]", ""), ",", ".")
    return to_decimal(t)


def comma_strict(text: Column) -> Column:
    t = strip_ws(text)
    t = F.when(t.isin(SUPPRESSION_MARKS), F.lit(None)).otherwise(t)
    return to_decimal(F.regexp_replace(t, ",", "."))


def mixed(text: Column) -> Column:
    t = F.regexp_replace(text, r"[\s\u00A0]", "")
    t = F.when(t.contains(","), F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")).otherwise(t)
    return to_decimal(t)


def comma_grouped(text: Column) -> Column:
    return to_decimal(F.regexp_replace(text, r"[,\s\u00A0]", ""))


def integer_grouped(text: Column) -> Column:
    t = F.regexp_replace(strip_ws(text), r"[.,]", "")
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast(VALUE_TYPE))


def plain_integer(text: Column) -> Column:
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast(VALUE_TYPE))


DIALECTS = {
    "plain": plain,
    "comma_decimal": comma_decimal,
    "comma_strict": comma_strict,
    "mixed": mixed,
    "comma_grouped": comma_grouped,
    "integer_grouped": integer_grouped,
    "plain_integer": plain_integer,
}


def parse_number(text: Column, dialect: str) -> Column:
    return DIALECTS[dialect](text)
