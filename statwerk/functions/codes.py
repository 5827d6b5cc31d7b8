"""Region codes: cleaning, scope and level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statwerk.functions.text import strip_ws
from statwerk.model import NATION_CODE, STATE_CODE


def clean_region_code(code: Column) -> Column:
    """Trim and remove the ``.0`` a float reader leaves behind (``5111.0``)."""
    return F.regexp_replace(strip_ws(code), r"\.0$", "")


def in_state_scope(code: Column, state_prefix: str = STATE_CODE,
                   extra_codes: tuple[str, ...] = (NATION_CODE,)) -> Column:
    """Codes of the state (by prefix) plus listed comparison codes such as the nation."""
    return code.startswith(state_prefix) | code.isin(list(extra_codes))


def region_level(code: Column) -> Column:
    """Level from code length: DG nation, 2 state, 3 administrative district,
    5 district, 8 municipality, anything else other."""
    n = F.length(code)
    return (F.when(code == F.lit(NATION_CODE), F.lit("nation"))
            .when(n == 2, F.lit("state"))
            .when(n == 3, F.lit("administrative_district"))
            .when(n == 5, F.lit("district"))
            .when(n == 8, F.lit("municipality"))
            .otherwise(F.lit("other")))


def is_district(code: Column) -> Column:
    return F.length(code) == 5


def is_urban_district(code: Column) -> Column:
    """Urban districts (kreisfreie Städte): five-character codes whose fourth character is 1."""
    return (F.length(code) == 5) & (F.substring(code, 4, 1) == F.lit("1"))
