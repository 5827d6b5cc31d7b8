"""Decoding breakdown columns and packed notes into the canonical vocabulary.

The legacy loader spelled breakdowns in several languages and cases and packed
every other breakdown into free-text ``notes``. These expressions map them to
one vocabulary, all JVM-side so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statwerk.functions.text import strip_ws
from statwerk.model import TOTAL

# Spellings that mean "male", "female", "german", "foreign" or "no breakdown",
# compared after trimming and lower-casing.
MALE_WORDS = ["male", "männlich"]
FEMALE_WORDS = ["female", "weiblich"]
GERMAN_WORDS = ["german", "deutsch"]
FOREIGN_WORDS = ["foreign", "foreigner", "ausländer"]
TOTAL_WORDS = ["", "total", "insgesamt"]

# A notes item that is a breakdown: ``key:code``.
BREAKDOWN_ITEM = r"^[a-z_]+:[A-Za-z0-9_]+$"
# Notes items are separated by ``|`` or ``;``.
NOTES_SEPARATOR = r"[|;]"


def _norm(col: Column) -> Column:
    return F.lower(strip_ws(col))


def gender_code(col: Column) -> Column:
    v = _norm(col)
    return (F.when(v.isNull() | v.isin(TOTAL_WORDS), F.lit(TOTAL))
            .when(v.isin(MALE_WORDS), F.lit("male"))
            .when(v.isin(FEMALE_WORDS), F.lit("female"))
            .otherwise(v))


def nationality_code(col: Column) -> Column:
    v = _norm(col)
    return (F.when(v.isNull() | v.isin(TOTAL_WORDS), F.lit(TOTAL))
            .when(v.isin(GERMAN_WORDS), F.lit("german"))
            .when(v.isin(FOREIGN_WORDS), F.lit("foreign"))
            .otherwise(v))


def plain_code(col: Column) -> Column:
    """Age group and migration background: trimmed, lower case, ``total`` when empty."""
    v = _norm(col)
    return F.when(v.isNull() | v.isin(TOTAL_WORDS), F.lit(TOTAL)).otherwise(v)


def breakdown_pairs(notes: Column) -> Column:
    """The ``key:code`` items of packed notes, without ``code = total``, sorted."""
    items = F.transform(F.split(notes, NOTES_SEPARATOR), lambda x: strip_ws(x))
    pairs = F.filter(items, lambda x: x.rlike(BREAKDOWN_ITEM) & ~x.endswith(":" + TOTAL))
    # Keys contain only [a-z_], which sort after ':', so sorting the joined
    # strings sorts by key and then by code.
    return F.array_sort(F.array_distinct(pairs))


def category_code(notes: Column) -> Column:
    """Canonical ``category``: sorted ``key:code`` pairs joined with ``|``, or ``total``."""
    pairs = breakdown_pairs(notes)
    return F.when(F.coalesce(F.size(pairs), F.lit(0)) > 0, F.array_join(pairs, "|")).otherwise(F.lit(TOTAL))


def decode_breakdowns(df, gender="gender", nationality="nationality", age_group="age_group",
                      migration="migration_background", notes="notes"):
    """Add canonical breakdown columns and ``is_total`` to a frame of raw rows."""
    out = df.withColumns({
        "gender": gender_code(F.col(gender)),
        "nationality": nationality_code(F.col(nationality)),
        "age_group": plain_code(F.col(age_group)),
        "migration_background": plain_code(F.col(migration)),
        "category": category_code(F.col(notes)),
    })
    return out.withColumn("is_total", is_total_expr())


def is_total_expr() -> Column:
    cond = F.lit(True)
    for c in ("gender", "nationality", "age_group", "migration_background", "category"):
        cond = cond & (F.col(c) == F.lit(TOTAL))
    return cond


# --- display notes -------------------------------------------------------------

def grouped_count(value: Column) -> Column:
    """A count with points between thousands and no decimals, as the exports print it."""
    return F.translate(F.format_number(value, 0), ",", ".")


def labelled_note(key: str, code: Column, label: Column) -> Column:
    """``key:code|Label``: a breakdown item followed by its display label."""
    return F.concat(F.lit(key + ":"), code, F.lit("|"), label)


def measures_note(parts: Column, lead: Column | None = None) -> Column:
    """Prose note of side measures: optional lead text, then ``Label: value unit``
    for every part whose value is present, joined with ``; ``.

    ``parts`` is an array of structs ``(label, value, unit)`` with a decimal
    value; missing values are left out, and a note without any part is null.
    """
    present = F.filter(parts, lambda p: p["value"].isNotNull())
    texts = F.transform(present, lambda p: F.concat_ws(" ", F.concat(p["label"], F.lit(": "), grouped_count(p["value"])),
                                                        p["unit"]))
    if lead is not None:
        texts = F.concat(F.array(lead), texts)
    return F.when(F.size(texts) > 0, F.array_join(texts, "; "))
