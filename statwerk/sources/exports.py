"""Semicolon text exports: cleaning lines, locating data blocks, splitting fields.

Exports arrive as one row per line ``(file_path, line_no, line)``; a folder of
raw files is read into that shape by :func:`read_export_files`. Files are
small and many, so the work is spread across files. Per-file facts (where the
data block starts, where the footer is) are one grouped aggregate joined back
to the lines, never a window, so a very large file is not pinned to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.functions.codes import clean_region_code, in_state_scope
from statwerk.functions.text import clean_line, field, split_fields, strip_ws

FOOTER_PREFIX = "_"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}"


def read_export_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw text files into ``(file_path, line_no, line)`` with 0-based line numbers.

    Each file is read whole (exports are small) and split into lines on the
    executors; ``posexplode`` keeps the original line order within the file.
    Folders are searched recursively, as exports lie in ``<table>/<year>/``
    below the given folder.
    """
    raw = (spark.read.option("recursiveFileLookup", True).text(paths, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text")))
    return raw.select("file_path", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def path_segment(path: Column, after: str, offset: int = 0) -> Column:
    """The path segment ``offset`` places after the segment named ``after``."""
    parts = F.split(path, "/")
    pos = F.array_position(parts, F.lit(after))
    return F.when(pos > 0, F.try_element_at(parts, (pos + 1 + offset).cast("int")))


def export_lines_of(lines: DataFrame, table: str) -> DataFrame:
    """Cleaned lines of one source table's exports, with their split fields."""
    rows = lines.filter(F.col("file_path").contains(f"/{table}/"))
    cleaned = clean_line(F.col("line"))
    return rows.select("file_path", "line_no", cleaned.alias("line"), split_fields(cleaned).alias("fields"))


def locate_block(rows: DataFrame, start: Column | int, start_marker: Column | None = None,
                 footer_prefix: str = FOOTER_PREFIX) -> DataFrame:
    """Keep each file's data block: from its start line up to (not including) the footer.

    ``start`` is a fixed first data line, or, with ``start_marker``, the data
    begins on the line after the first line meeting the marker. The block ends
    before the first line after the start that begins with ``footer_prefix``.
    Files without a start line have no block.
    """
    footer = F.col("line").startswith(footer_prefix)
    if start_marker is None:
        # A fixed start: the first footer at or after it, one plain minimum per file.
        bounds = (rows.groupBy("file_path")
                  .agg(F.min(F.when(footer & (F.col("line_no") >= start), F.col("line_no"))).alias("_end"))
                  .select("file_path", F.lit(start).alias("_start"), "_end"))
    else:
        # The start depends on the marker line found in the same pass, so the
        # footer lines of the file (a handful) are kept until it is known.
        bounds = (rows.groupBy("file_path")
                  .agg((F.min(F.when(start_marker, F.col("line_no"))) + 1).alias("_start"),
                       F.collect_set(F.when(footer, F.col("line_no"))).alias("_footers"))
                  .filter(F.col("_start").isNotNull())
                  .select("file_path", "_start",
                          F.array_min(F.filter("_footers", lambda x: x >= F.col("_start"))).alias("_end")))
    return (rows.join(bounds, "file_path")
            .filter((F.col("line_no") >= F.col("_start"))
                    & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))))
            .drop("_start", "_end"))


def with_region(rows: DataFrame, code_field: int) -> DataFrame:
    """Add the cleaned region code of a 0-based field."""
    return rows.withColumn("region_code", clean_region_code(field(F.col("fields"), code_field)))


def region_status(geography: DataFrame) -> DataFrame:
    """Per region code: whether an active catalogue row exists."""
    return (geography.groupBy(strip_ws(F.col("region_code")).alias("region_code"))
            .agg(F.max(F.col("is_active").cast("int")).alias("_active")))


def split_by_region(rows: DataFrame, geography: DataFrame, require_active: bool = True,
                    scoped: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split data rows into accepted rows and rejected rows with a reason.

    Out-of-scope codes (not the nation and not in the state) are dropped
    silently when ``scoped``; codes unknown to the catalogue are rejected as
    ``unknown_region``, inactive ones as ``inactive_region`` when
    ``require_active``.
    """
    from statwerk.operators.dims import bounded_broadcast
    if scoped:
        rows = rows.filter(in_state_scope(F.col("region_code")))
    tagged = rows.join(bounded_broadcast(region_status(geography)), "region_code", "left")
    reason = (F.when(F.col("_active").isNull(), F.lit("unknown_region"))
              .when((F.col("_active") == 0) & F.lit(require_active), F.lit("inactive_region")))
    tagged = tagged.withColumn("reason", reason).drop("_active")
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def emit_cells(rows: DataFrame, ids: list[str], cells: list[tuple[dict, Column]]) -> DataFrame:
    """Turn each row into one fact per cell; ``cells`` pairs fixed column values with a value.

    Written as ``inline`` over an array of structs, a single narrow step; null
    values make no fact.
    """
    names = sorted({k for attrs, _ in cells for k in attrs})
    structs = []
    for attrs, value in cells:
        fields = [(attrs.get(n) if isinstance(attrs.get(n), Column) else F.lit(attrs.get(n))).alias(n)
                  for n in names]
        structs.append(F.struct(*fields, value.alias("value")))
    return rows.select(*ids, F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


# Source tables of the three export layouts.
ESTABLISHMENTS_TABLE = "52111-01-02-4"
CARE_TABLE = "22421-02i"
GDP_TABLE = "82711-01i"


def establishment_rows(lines: DataFrame) -> DataFrame:
    """Data rows of the establishments-by-size exports.

    Six preamble lines, then data up to the footer; rows with fewer than eight
    fields are skipped. Adds the cleaned ``region_code``.
    """
    rows = locate_block(export_lines_of(lines, ESTABLISHMENTS_TABLE), 6)
    return with_region(rows.filter(F.size("fields") >= 8), 1)


def care_rows(lines: DataFrame) -> DataFrame:
    """Data rows of the care-recipient exports: after the unit row (``Anzahl`` in
    the fifth field) and before the footer, with at least eight fields."""
    rows = export_lines_of(lines, CARE_TABLE)
    unit_row = F.regexp_replace(field(F.col("fields"), 4), r"^\s+|\s+$", "") == F.lit("Anzahl")
    block = locate_block(rows, 0, start_marker=unit_row)
    return with_region(block.filter(F.size("fields") >= 8), 1)


def gdp_rows(lines: DataFrame) -> DataFrame:
    """Data rows of the GDP exports: line 10 up to the footer, at least 15 fields."""
    block = locate_block(export_lines_of(lines, GDP_TABLE), 10)
    return with_region(block.filter(F.size("fields") >= 15), 1)


def located_export_rows(lines: DataFrame) -> DataFrame:
    """Data rows of all three layouts as ``(file_path, line_no, region_code)``."""
    cols = ["file_path", "line_no", "region_code"]
    return (establishment_rows(lines).select(*cols)
            .unionByName(care_rows(lines).select(*cols))
            .unionByName(gdp_rows(lines).select(*cols)))
