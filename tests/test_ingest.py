"""Raw-file ingests on small made-up exports with the usual dirt: byte-order
marks, CRLF, quoted names containing ';', suppression marks, out-of-scope and
unknown codes, short rows, footers and a later download revising a value."""

from __future__ import annotations

from decimal import Decimal

import pytest

from statwerk.plans import ingest as ig


@pytest.fixture
def geography(spark):
    rows = [(1, "05", "Land", "state", True), (2, "05111", "Stadt A", "district", True),
            (3, "05113", "Stadt C", "district", False), (4, "05111000", "Stadt A", "municipality", True),
            (5, "DG", "Bund", "nation", True)]
    return spark.createDataFrame(rows, "geo_id long, region_code string, region_name string, "
                                       "region_type string, is_active boolean")


def _lines(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def _facts(df, *cols):
    """Value by key columns (a bare key when there is one key column)."""
    keys = cols[:-1]
    if len(keys) == 1:
        return {r[keys[0]]: r[cols[-1]] for r in df.collect()}
    return {tuple(r[c] for c in keys): r[cols[-1]] for r in df.collect()}


def test_establishments(spark, geography):
    preamble = ["﻿Register", "t", "Stichtag", "Jahr", ";;;Insgesamt;0-10;10-50;50-250;250+", ";;;Anzahl"]
    first = preamble + [
        "2019;DG;Bund;100;50;30;15;5",
        '2019;05111;"Stadt; A";40;x;10;5;',
        "2019;05111.0;Stadt A;41;20;10;5;6",   # same region after cleaning, later line wins in this file
        "2019;05113;Stadt C;9;1;1;1;1",         # inactive: rejected
        "2019;09162;Draussen;7;1;1;1;1",        # out of scope: dropped silently
        "2019;05999;Unbekannt;7;1;1;1;1",       # unknown: rejected
        "2019;05111000;Stadt A",                # short row: skipped
        "_____",
        "2019;05111000;Stadt A;1;1;1;1;1",      # after the footer: ignored
    ]
    later = preamble + ["2019;DG;Bund;101;50;30;15;6"]
    lines = _lines(spark, {"exports/52111-01-02-4/2019/download_001.csv": first,
                           "exports/52111-01-02-4/2019/download_002.csv": later})
    facts, rejects = ig.ingest_establishments(lines, geography)
    got = _facts(facts, "region_code", "year", "category", "value")
    assert got[("DG", 2019, "total")] == Decimal("101.0000")
    assert got[("DG", 2019, "size:250_plus")] == Decimal("6.0000")
    assert got[("05111", 2019, "total")] == Decimal("41.0000")
    assert got[("05111", 2019, "size:0_10")] == Decimal("20.0000")
    assert all(k[0] in ("DG", "05111") for k in got)
    assert len(got) == 10
    reasons = {(r["region_code"], r["reason"]) for r in rejects.collect()}
    assert reasons == {("05113", "inactive_region"), ("05999", "unknown_region")}
    assert {r["is_total"] for r in facts.filter("category = 'total'").collect()} == {True}


def test_care_block_and_numbers(spark, geography):
    lines = _lines(spark, {"exports/22421-02i/2017/download_000.csv": [
        "Pflege\r", "Erhebung 2017\r", ";;;;Insgesamt;Pflegeheim;Stationär;Pflegegeld\r",
        ";;;;Anzahl;Anzahl;Anzahl;Anzahl\r",
        "2017-12-15;05111;Stadt A;Insgesamt;1 234;200;–;1 000\r",
        "2017-12-15;05111;Stadt A;Pflegegrad 2;12,5;x;3;4\r",
        "_ Fußnote\r", "2017-12-15;05111;Stadt A;Pflegegrad 3;1;1;1;1\r"]})
    facts, _ = ig.ingest_care(lines, geography)
    got = _facts(facts, "indicator_id", "category", "value")
    assert got[(72, "total")] == Decimal("1234.0000")
    assert (74, "total") not in got
    assert got[(72, "care_level:2")] == Decimal("12.5000")
    assert (73, "care_level:2") not in got
    assert not any(k[1] == "care_level:3" for k in got)


def test_gdp_mixed_numbers(spark, geography):
    head = ["﻿VGR", "", "", "Jahr 1991", "", "Stand", "",
            ";;;" + ";".join(["BIP"] * 12), ";;;" + ";".join(f"m{i}" for i in range(12)), ";;;" + ";".join(["EUR"] * 12)]
    row = "1991;05111;Stadt A;1.234,5;1 234,5;1 234,5;1234,5;12;.;-;x;;7;8;9;99"
    lines = _lines(spark, {"exports/82711-01i/1991/download_000.csv": head + [row]})
    facts, _ = ig.ingest_gdp(lines, geography)
    got = _facts(facts, "indicator_id", "value")
    assert got[29] == got[30] == got[31] == got[32] == Decimal("1234.5000")
    assert got[33] == Decimal("12.0000")
    assert 34 not in got and 35 not in got and 36 not in got and 37 not in got
    assert got[40] == Decimal("9.0000")
    assert set(got) == {29, 30, 31, 32, 33, 38, 39, 40}


def test_commuters(spark, geography):
    pre = ['﻿"Pendler"', '""', '""', '""', '"Gebietsstand: 31.12.2019"'] + ['""'] * 6
    inc = pre + ['"Arbeitsort";"Schlüssel";"Wohnort";"Schlüssel";"Insgesamt";"Männer";"Frauen";"Deutsche";"Ausländer";"Azubi"',
                 '"Stadt A";"05111";"Alle";"0";"12.000";"7.000";"5.000";"*";"1.000";"300"',
                 '"Stadt A";"05111";"Stadt C";"05113";"5";"3";"2";"4";"1";"0"']
    out = pre + ['"Wohnort";"Schlüssel";"Arbeitsort";"Schlüssel";"Insgesamt";"Männer";"Frauen";"Deutsche";"Ausländer";"Azubi"',
                 '"Stadt Z";"05999";"Alle";"0";"1";"1";"1";"1";"1";"1"']
    no_year = ['﻿"x"'] + ['""'] * 10 + inc[11:]
    lines = _lines(spark, {"commuters/2019/ein/pendler_05111_1.csv": inc,
                           "commuters/2019/aus/pendler_05999_1.csv": out,
                           "commuters/2019/ein/pendler_05111_2.csv": no_year})
    facts, rejects = ig.ingest_commuters(lines, geography)
    got = _facts(facts, "indicator_id", "gender", "nationality", "category", "value")
    assert got[(101, "total", "total", "total")] == Decimal("12000.0000")
    assert got[(101, "male", "total", "total")] == Decimal("7000.0000")
    assert (101, "total", "german", "total") not in got
    assert got[(101, "total", "total", "group:trainees")] == Decimal("300.0000")
    assert len(got) == 5
    assert [r["region_code"] for r in rejects.collect()] == ["05999"]
    assert facts.filter("is_total").count() == 1


def test_commuter_files_read_from_disk(spark, geography):
    # Made-up commuter file on disk: byte-order mark, CRLF line ends, quoted fields.
    import os
    import tempfile

    from statwerk.sources.exports import read_export_files
    root = tempfile.mkdtemp(prefix="statwerk-commuters-")
    folder = os.path.join(root, "commuters", "2020", "ein")
    os.makedirs(folder)
    pre = ['"Pendler"', '""', '""', '""', '"Area status: 30.06.2020"'] + ['""'] * 6
    rows = pre + ['"Arbeitsort";"Schlüssel";"Wohnort";"Schlüssel";"Insgesamt";"Männer";"Frauen";"Deutsche";'
                  '"Ausländer";"Azubi"', '"Stadt A";"05111";"Alle";"0";"2.500";"1.500";"1.000";"2.000";"500";"50"']
    with open(os.path.join(folder, "pendler_05111_1.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeff" + "\r\n".join(rows) + "\r\n")
    facts, _ = ig.ingest_commuters(read_export_files(spark, os.path.join(root, "commuters")), geography)
    got = _facts(facts, "year", "indicator_id", "gender", "nationality", "category", "value")
    assert got[(2020, 101, "total", "total", "total")] == Decimal("2500.0000")
    assert got[(2020, 101, "total", "foreign", "total")] == Decimal("500.0000")
    assert len(got) == 6


def test_sector_wages(spark, geography):
    head = [(i, [f"h{i}"]) for i in range(10)]
    rows = head + [(10, ["05111", "Stadt A", "Insgesamt", "1,234", "1", "2", "X", "4", "5", "6", "3,100"]),
                   (11, ["05111", "Stadt A", "Land- und Forst", "10", "1", "*", "1", "1", "1", "1"]),
                   (12, ["© Quelle"])]
    sheets = spark.createDataFrame([("workbooks/entgelte_2021_000.xlsx", "8.3", n, c) for n, c in rows],
                                   "file_path string, sheet string, row_no int, cells array<string>")
    facts, _ = ig.ingest_sector_wages(sheets, geography)
    got = _facts(facts, "indicator_id", "category", "value")
    assert got[(92, "total")] == Decimal("1234.0000")
    assert got[(93, "total")] == Decimal("3100.0000")
    assert got[(94, "bracket:1")] == Decimal("1.0000")
    assert (94, "bracket:3") not in got
    assert got[(92, "sector:land-_und_forst")] == Decimal("10.0000")
    assert (93, "sector:land-_und_forst") not in got
    assert got[(94, "sector:land-_und_forst|bracket:6")] == Decimal("1.0000")
    assert {r["year"] for r in facts.collect()} == {2021}


def test_occupation_and_group_wages_share_the_sector_layout(spark, geography):
    # Made-up workbook rows of sheets 8.1 and 8.4 with the sector sheet's columns.
    data = [(10, ["05111", "Stadt A", "Insgesamt", "2,000", "1", "2", "3", "4", "5", "6", "3,500"]),
            (11, ["05111", "Stadt A", "Männer", "1,100", "1", "1", "1", "1", "1", "1", "3,700"]),
            (12, ["05999", "Unbekannt", "Insgesamt", "5", "1", "1", "1", "1", "1", "1", "1"])]
    rows = [("workbooks/entgelte_2023_000.xlsx", sheet, n, c) for sheet in ("8.1", "8.4") for n, c in data]
    sheets = spark.createDataFrame(rows, "file_path string, sheet string, row_no int, cells array<string>")
    groups, rejected = ig.ingest_group_wages(sheets, geography)
    got = _facts(groups, "indicator_id", "category", "value")
    assert got[(89, "total")] == Decimal("2000.0000")
    assert got[(90, "group:männer")] == Decimal("3700.0000")
    assert got[(91, "group:männer|bracket:6")] == Decimal("1.0000")
    assert len(got) == 16
    assert [(r.region_code, r.source) for r in rejected.collect()] == [("05999", "8.1")]
    occupations, _ = ig.ingest_occupation_wages(sheets, geography)
    got = _facts(occupations, "indicator_id", "category", "value")
    assert got[(95, "occupation:männer")] == Decimal("1100.0000")
    assert got[(97, "bracket:3")] == Decimal("3.0000")


def test_low_wages_thresholds_have_no_total(spark, geography):
    rows = [(10, ["05111", "Stadt A", "2,000", "400", "20.0", "300", "15.0", "X", "X"])]
    sheets = spark.createDataFrame([("workbooks/entgelte_2022_000.xlsx", "8.5", n, c) for n, c in rows],
                                   "file_path string, sheet string, row_no int, cells array<string>")
    facts, _ = ig.ingest_low_wages(sheets, geography)
    got = _facts(facts, "indicator_id", "category", "value")
    assert len(got) == 5
    assert got[(100, "total")] == Decimal("2000.0000")
    assert got[(99, "threshold:west")] == Decimal("15.0000")
    assert facts.filter("is_total").count() == 1
