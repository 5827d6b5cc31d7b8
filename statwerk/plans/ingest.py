"""Loading the raw deliveries into canonical facts.

Every ingest turns raw lines or sheet rows into facts keyed like the canonical
fact table. Rows whose region is unknown to the catalogue (or inactive, where
the source demands an active region) are split off as rejects with a reason.
When several files give the same fact, the file with the greatest path (the
latest download) wins; that choice is a grouped ``max_by``, which aggregates
partially before its shuffle and spreads over the full fact key.

The ``ingest_*`` functions take DataFrames and return ``(facts, rejects)``;
the ``*_job`` functions read a warehouse folder and return the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.functions.codes import in_state_scope
from statwerk.functions.numbers import comma_decimal, mixed, plain, plain_integer
from statwerk.functions.text import field, strip_ws
from statwerk.model import TOTAL, VALUE_TYPE
from statwerk.operators.dims import bounded_broadcast, checks_sizes_once
from statwerk.sources import commuters as cm
from statwerk.sources import exports as ex
from statwerk.sources import responses as rs
from statwerk.sources import workbooks as wb
from statwerk.tables import Tables

FACT_OUT = ["region_code", "year", "indicator_id", "gender", "nationality", "age_group",
            "migration_background", "category", "value", "is_total"]

ESTABLISHMENTS = 22
CARE = {4: 72, 5: 73, 6: 74, 7: 75}
GDP_FIRST = 29
GROUP_EMPLOYEES, GROUP_MEDIAN, GROUP_BRACKETS = 89, 90, 91
SECTOR_EMPLOYEES, SECTOR_MEDIAN, SECTOR_BRACKETS = 92, 93, 94
OCCUPATION_EMPLOYEES, OCCUPATION_MEDIAN, OCCUPATION_BRACKETS = 95, 96, 97
LOW_WAGE_COUNT, LOW_WAGE_PERCENT, LOW_WAGE_EMPLOYEES = 98, 99, 100


def _cells(rows: DataFrame, ids: list[str], cells: list[tuple[dict, Column]]) -> DataFrame:
    """One fact per (attributes, value) pair of each row; null values make no fact."""
    return ex.emit_cells(rows, ids, cells)


def canonical(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill breakdown columns a source lacks with ``total`` and order the columns;
    ``keep`` names further columns carried at the end, as is the file of facts counted by file."""
    keep += ("file_path",) if "file_path" in facts.columns else ()
    for c in ("gender", "nationality", "age_group", "migration_background", "category"):
        if c not in facts.columns:
            facts = facts.withColumn(c, F.lit(TOTAL))
    return facts.select(
        "region_code", F.col("year").cast("int").alias("year"),
        F.col("indicator_id").cast("bigint").alias("indicator_id"),
        "gender", "nationality", "age_group", "migration_background", "category",
        F.col("value").cast(VALUE_TYPE).alias("value"),
        ((F.col("gender") == TOTAL) & (F.col("nationality") == TOTAL) & (F.col("age_group") == TOTAL)
         & (F.col("migration_background") == TOTAL) & (F.col("category") == TOTAL)).alias("is_total"),
        *keep)


def _latest_file(facts: DataFrame, key: list[str], by_file: bool = False) -> DataFrame:
    """One fact per key from the greatest ``file_path`` (then the last line).

    With ``by_file``, one for each file that gives it: what each file would bring alone.
    """
    kept = (facts.groupBy(*key, *(["file_path"] if by_file else []))
            .agg(F.max_by(F.col("value"), F.struct("file_path", "line_no")).alias("value")))
    return kept


def _rejects(rejected: DataFrame, source: str) -> DataFrame:
    return rejected.select("file_path", F.col("line_no").cast("int").alias("line_no"), "region_code",
                           "reason", F.lit(source).alias("source"))


# --- semicolon exports ------------------------------------------------------

# Size-class cells of an establishments row: field position and category.
SIZE_CLASSES = [(3, TOTAL), (4, "size:0_10"), (5, "size:10_50"), (6, "size:50_250"), (7, "size:250_plus")]


def establishment_cells(lines: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Establishment values per file and line, before the latest file is chosen, and the rejects."""
    rows, rejected = ex.split_by_region(ex.establishment_rows(lines), geography)
    cells = _cells(
        rows.withColumn("year", strip_ws(field(F.col("fields"), 0)).try_cast("int")),
        ["file_path", "line_no", "region_code", "year"],
        [({"category": cat}, plain(field(F.col("fields"), i))) for i, cat in SIZE_CLASSES])
    return cells.filter(F.col("year").isNotNull()), rejected


def ingest_establishments(lines: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Establishments by size (indicator 22): one fact per region, year and size class."""
    cells, rejected = establishment_cells(lines, geography)
    facts = _latest_file(cells, ["region_code", "year", "category"], by_file)
    return canonical(facts.withColumn("indicator_id", F.lit(ESTABLISHMENTS))), _rejects(rejected, ex.ESTABLISHMENTS_TABLE)


def care_level(text: Column) -> Column:
    t = strip_ws(text)
    return (F.when(t == "Insgesamt", F.lit(TOTAL))
            .when(t.rlike(r"^Pflegegrad \d+$"),
                  F.concat(F.lit("care_level:"), F.regexp_extract(t, r"(\d+)$", 1))))


def ingest_care(lines: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Care recipients (indicators 72-75) by care level."""
    rows, rejected = ex.split_by_region(ex.care_rows(lines), geography)
    rows = rows.select(
        "file_path", "line_no", "region_code", "fields",
        F.regexp_extract(strip_ws(field(F.col("fields"), 0)), r"^(\d{4})-\d{2}-\d{2}", 1)
        .try_cast("int").alias("year"),
        care_level(field(F.col("fields"), 3)).alias("category"))
    facts = _cells(rows.filter(F.col("year").isNotNull() & F.col("category").isNotNull()),
                   ["file_path", "line_no", "region_code", "year", "category"],
                   [({"indicator_id": ind}, comma_decimal(field(F.col("fields"), i))) for i, ind in CARE.items()])
    facts = _latest_file(facts, ["region_code", "year", "indicator_id", "category"], by_file)
    return canonical(facts), _rejects(rejected, ex.CARE_TABLE)


def ingest_gdp(lines: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """GDP, GDP per worker and value added (indicators 29-40): twelve measures per row."""
    loadable = bounded_broadcast(gdp_measure_names(lines).filter("loadable").select("file_path"))
    rows, rejected = ex.split_by_region(ex.gdp_rows(lines).join(loadable, "file_path", "left_semi"), geography)
    rows = rows.withColumn("year", strip_ws(field(F.col("fields"), 0)).try_cast("int"))
    facts = _cells(rows.filter(F.col("year").isNotNull()),
                   ["file_path", "line_no", "region_code", "year"],
                   [({"indicator_id": GDP_FIRST + k}, mixed(field(F.col("fields"), 3 + k))) for k in range(12)])
    facts = _latest_file(facts, ["region_code", "year", "indicator_id"], by_file)
    return canonical(facts), _rejects(rejected, ex.GDP_TABLE)


def gdp_measure_names(lines: DataFrame) -> DataFrame:
    """Measure names per GDP file from its two header rows (lines 7 and 8).

    A name is the upper header cell, joined with the lower one when they differ.
    ``measures`` counts the named columns after year, code and name; a file
    with fewer than twelve cannot be loaded.
    """
    rows = ex.export_lines_of(lines, ex.GDP_TABLE).filter(F.col("line_no").isin(7, 8))

    def from_fourth(cells: str) -> Column:
        return F.slice(cells, F.lit(4), F.greatest(F.size(cells), F.lit(0)))

    heads = rows.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 7, F.col("fields"))).alias("upper"),
        F.max(F.when(F.col("line_no") == 8, F.col("fields"))).alias("lower"))
    names = F.zip_with(from_fourth("upper"), from_fourth("lower"), lambda a, b: F.when(
        F.coalesce(b, F.lit("")).isin("", a), a).otherwise(F.concat_ws(" ", a, b)))
    named = F.filter(names, lambda x: F.coalesce(x, F.lit("")) != "")
    return heads.select("file_path", named.alias("measures"), F.size(named).alias("measure_count"),
                        (F.size(named) >= 12).alias("loadable"))


# --- commuter files ---------------------------------------------------------

def ingest_commuters(lines: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Incoming (101) and outgoing (102) commuters with six breakdowns per place."""
    rows = cm.commuter_total_rows(lines)
    codes = bounded_broadcast(geography.select(strip_ws(F.col("region_code")).alias("region_code")).distinct()
                              .withColumn("_known", F.lit(True)))
    tagged = rows.join(codes, "region_code", "left")
    known = tagged.filter(F.col("_known").isNotNull())
    rejected = (tagged.filter(F.col("_known").isNull())
                .withColumn("reason", F.lit("unknown_region")))
    facts = _cells(known, ["file_path", "line_no", "region_code", "year", "indicator_id"],
                   [({"gender": g, "nationality": n, "category": c}, cm.count_value(field(F.col("fields"), i)))
                    for i, g, n, c in cm.MEASURES])
    facts = _latest_file(facts, ["region_code", "year", "indicator_id", "gender", "nationality", "category"], by_file)
    return canonical(facts), _rejects(rejected, "commuters")


# --- wage workbooks ---------------------------------------------------------

def ingest_wage_groups(sheets: DataFrame, geography: DataFrame, sheet: str, label, employees: int,
                       median: int, brackets: int, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Employees, median wage and six bracket counts per region, group and year of one sheet.

    Rows hold code, name, group label, employees, six bracket counts and the
    median; ``label`` turns the group label into the category.
    """
    candidates = wb.sheet_rows(sheets, sheet)
    rows = wb.known_code_rows(candidates, geography).withColumn("group", label(wb.cell(2)))
    bracket_cat = [F.when(F.col("group") == TOTAL, F.lit(f"bracket:{k}"))
                   .otherwise(F.concat(F.col("group"), F.lit(f"|bracket:{k}"))) for k in range(1, 7)]
    cells = [({"indicator_id": F.lit(employees), "category": F.col("group")}, wb.sheet_number(wb.cell(3))),
             ({"indicator_id": F.lit(median), "category": F.col("group")}, wb.sheet_number(wb.cell(10)))]
    cells += [({"indicator_id": F.lit(brackets), "category": bracket_cat[k]},
               wb.sheet_number(wb.cell(4 + k))) for k in range(6)]
    facts = _cells(rows.withColumnRenamed("row_no", "line_no"),
                   ["file_path", "line_no", "region_code", "year"], cells)
    facts = _latest_file(facts, ["region_code", "year", "indicator_id", "category"], by_file)
    rejected = (wb.code_like_unknown_rows(candidates, geography)
                .select("file_path", F.col("row_no").alias("line_no"), "region_code",
                        F.lit("unknown_region").alias("reason")))
    return canonical(facts), _rejects(rejected, sheet)


def ingest_sector_wages(sheets: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sheet 8.3: employees (92), median wage (93) and six bracket counts (94) per sector."""
    return ingest_wage_groups(sheets, geography, "8.3", wb.sector_category,
                              SECTOR_EMPLOYEES, SECTOR_MEDIAN, SECTOR_BRACKETS, by_file)


def ingest_group_wages(sheets: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet 8.1: employees (89), median wage (90) and six bracket counts (91) per
    demographic group (gender, nationality, age, qualification, ...)."""
    return ingest_wage_groups(sheets, geography, "8.1", lambda t: wb.group_category(t, "group"),
                              GROUP_EMPLOYEES, GROUP_MEDIAN, GROUP_BRACKETS)


def ingest_occupation_wages(sheets: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet 8.4: employees (95), median wage (96) and six bracket counts (97) per occupation."""
    return ingest_wage_groups(sheets, geography, "8.4", lambda t: wb.group_category(t, "occupation"),
                              OCCUPATION_EMPLOYEES, OCCUPATION_MEDIAN, OCCUPATION_BRACKETS)


def ingest_low_wages(sheets: DataFrame, geography: DataFrame, by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Sheet 8.5: low-wage count (98) and percent (99) per threshold, all employees (100)."""
    candidates = wb.sheet_rows(sheets, "8.5")
    rows = wb.known_code_rows(candidates, geography)
    cells = [({"indicator_id": LOW_WAGE_EMPLOYEES, "category": TOTAL}, wb.sheet_number(wb.cell(2)))]
    for k, threshold in enumerate(["national", "west", "east"]):
        cat = f"threshold:{threshold}"
        cells.append(({"indicator_id": LOW_WAGE_COUNT, "category": cat}, wb.sheet_number(wb.cell(3 + 2 * k))))
        cells.append(({"indicator_id": LOW_WAGE_PERCENT, "category": cat}, wb.sheet_number(wb.cell(4 + 2 * k))))
    facts = _cells(rows.withColumnRenamed("row_no", "line_no"),
                   ["file_path", "line_no", "region_code", "year"], cells)
    facts = _latest_file(facts, ["region_code", "year", "indicator_id", "category"], by_file)
    rejected = (wb.code_like_unknown_rows(candidates, geography)
                .select("file_path", F.col("row_no").alias("line_no"), "region_code",
                        F.lit("unknown_region").alias("reason")))
    return canonical(facts), _rejects(rejected, "8.5")


# --- saved service replies --------------------------------------------------

def ingest_saved_responses(replies: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exports carried in ready replies: total, male and female per region and year.

    When several replies give a fact, the latest ``requested_at`` wins, then
    the larger ``request_id``.
    """
    pairs = []
    for code, ind in rs.TABLE_INDICATORS.items():
        pairs += [F.lit(code), F.lit(ind).cast("bigint")]
    indicator = F.create_map(*pairs)[F.col("table_code")]
    rows = (rs.reply_data_rows(replies)
            .filter(F.size("fields") >= 6)
            .select("request_id", "line_no", "requested_at", indicator.alias("indicator_id"),
                    F.regexp_extract(field(F.col("fields"), 0), r"^(\d{4})", 1).cast("int").alias("year"),
                    strip_ws(field(F.col("fields"), 1)).alias("region_code"), "fields")
            .filter(F.col("indicator_id").isNotNull()))
    status = bounded_broadcast(ex.region_status(geography.select(
        strip_ws(F.col("region_code")).alias("region_code"), "is_active")))
    tagged = rows.join(status, "region_code", "left").withColumn(
        "reason", F.when(F.col("_active").isNull(), F.lit("unknown_region"))
        .when(F.col("_active") == 0, F.lit("inactive_region")))
    accepted = tagged.filter(F.col("reason").isNull())
    facts = _cells(accepted, ["request_id", "line_no", "requested_at", "region_code", "year", "indicator_id"],
                   [({"gender": g}, plain_integer(field(F.col("fields"), i)))
                    for i, g in [(3, TOTAL), (4, "male"), (5, "female")]])
    kept = (facts.groupBy("region_code", "year", "indicator_id", "gender")
            .agg(F.max_by("value", F.struct("requested_at", "request_id", "line_no")).alias("value")))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        F.concat(F.lit("request:"), F.col("request_id").cast("string")).alias("file_path"),
        "line_no", "region_code", "reason", F.lit("saved_responses").alias("source"))
    return canonical(kept), rejected


# --- profiles and quarantine -------------------------------------------------

def profile_export_files(lines: DataFrame) -> DataFrame:
    """One row per raw export file: source table, year, size, line endings and data lines."""
    from statwerk.functions.codes import clean_region_code
    from statwerk.functions.text import clean_line, split_fields
    fields = split_fields(clean_line(F.col("line")))
    code = clean_region_code(field(fields, 1))
    is_data = (F.size(fields) >= 8) & (code.rlike(r"^\d+$") | (code == "DG"))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.when(F.col("line_no") == 0, F.col("line").startswith("\ufeff"))).alias("has_bom"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"))
    return per_file.select(
        "file_path",
        ex.path_segment(F.col("file_path"), "exports").alias("source_table"),
        ex.path_segment(F.col("file_path"), "exports", 1).try_cast("int").alias("year"),
        F.col("line_count").cast("bigint"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.col("data_lines").cast("bigint"),
        (F.col("data_lines") > 0).alias("has_data"))


def rejected_export_rows(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """In-scope export data rows whose region is unknown or inactive."""
    rows = ex.located_export_rows(lines).filter(in_state_scope(F.col("region_code")))
    status = bounded_broadcast(ex.region_status(geography.select(
        strip_ws(F.col("region_code")).alias("region_code"), "is_active")))
    reason = (F.when(F.col("_active").isNull(), F.lit("unknown_region"))
              .when(F.col("_active") == 0, F.lit("inactive_region")))
    return (rows.join(status, "region_code", "left")
            .select("file_path", F.col("line_no").cast("int"), "region_code", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["file_path", "line_no"]))


def profile_column_roles(lines: DataFrame) -> DataFrame:
    """Guess, per export file, the field holding region codes and the first measure field.

    Among the file's lines with at least four fields, the code field is the
    position whose cleaned values most often look like region codes (``DG`` or
    two to eight digits); the measure field is the first later position whose
    values are numbers in at least half of those lines. Shares are reported so
    a reader can judge the guess.
    """
    from statwerk.functions.codes import clean_region_code
    from statwerk.functions.text import clean_line, split_fields
    rows = lines.select("file_path", split_fields(clean_line(F.col("line"))).alias("fields")) \
        .filter(F.size("fields") >= 4)
    cells = rows.select("file_path", F.posexplode("fields").alias("pos", "cell"))
    code = clean_region_code(F.col("cell"))
    number = F.regexp_replace(F.col("cell"), r"[\s\u00A0.,]", "")
    stats = cells.groupBy("file_path", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(code.rlike(r"^(DG|\d{2,8})$").cast("double")).alias("code_share"),
        F.avg((number.rlike(r"^[+-]?\d+$") & ~code.rlike(r"^\d{4}-")).cast("double")).alias("number_share"))
    per_file = stats.groupBy("file_path").agg(
        F.max_by("pos", F.struct("code_share", -F.col("pos"))).alias("code_field"),
        F.max("code_share").alias("code_share"),
        F.collect_list(F.struct("pos", "number_share")).alias("_cols"))
    first_measure = F.array_min(F.transform(
        F.filter("_cols", lambda c: (c["pos"] > F.col("code_field")) & (c["number_share"] >= 0.5)),
        lambda c: c["pos"]))
    with_measure = per_file.withColumn("measure_field", first_measure)
    share = F.filter("_cols", lambda c: c["pos"] == F.col("measure_field"))
    return with_measure.select(
        "file_path",
        ex.path_segment(F.col("file_path"), "exports").alias("source_table"),
        F.col("code_field").cast("int"), F.round("code_share", 4).alias("code_share"),
        F.col("measure_field").cast("int"),
        F.round(F.element_at(share, 1)["number_share"], 4).alias("measure_share"))


# --- jobs --------------------------------------------------------------------

@checks_sizes_once
def ingest_establishments_by_size_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest_establishments(t.export_lines, t.geography)[0]


@checks_sizes_once
def ingest_care_recipients_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest_care(t.export_lines, t.geography)[0]


@checks_sizes_once
def ingest_gdp_value_added_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = ingest_gdp(t.export_lines, t.geography)[0]
    return facts.select("region_code", "year", "indicator_id", "category", "value", "is_total")


@checks_sizes_once
def ingest_commuter_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = ingest_commuters(t.commuter_lines, t.geography)[0]
    return facts.select("region_code", "year", "indicator_id", "gender", "nationality", "category",
                        "value", "is_total")


@checks_sizes_once
def ingest_sector_wages_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = ingest_sector_wages(t.wage_sheets, t.geography)[0]
    return facts.select("region_code", "year", "indicator_id", "category", "value", "is_total")


@checks_sizes_once
def ingest_low_wages_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = ingest_low_wages(t.wage_sheets, t.geography)[0]
    return facts.select("region_code", "year", "indicator_id", "category", "value", "is_total")


@checks_sizes_once
def ingest_saved_response_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    facts = ingest_saved_responses(t.api_responses, t.geography)[0]
    return facts.select("region_code", "year", "indicator_id", "gender", "value", "is_total")


@checks_sizes_once
def unwrap_saved_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return rs.reply_status(Tables(spark, folder).api_responses)


@checks_sizes_once
def profile_export_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_export_files(Tables(spark, folder).export_lines)


@checks_sizes_once
def profile_commuter_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return cm.profile_commuter_files(Tables(spark, folder).commuter_lines)


@checks_sizes_once
def profile_column_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_column_roles(Tables(spark, folder).export_lines)


@checks_sizes_once
def rejected_export_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rejected_export_rows(t.export_lines, t.geography)


@checks_sizes_once
def classify_sector_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return wb.classify_sector_labels(Tables(spark, folder).wage_sheets)
