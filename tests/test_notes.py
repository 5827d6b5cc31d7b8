"""Display notes: labelled breakdown items and prose of side measures."""

from __future__ import annotations

from pyspark.sql import functions as F

from statwerk.functions.breakdowns import labelled_note, measures_note


def test_note_styles(spark):
    df = spark.createDataFrame([("public", "Öffentlich", 1234567, None), ("private", "Privat", None, 5)],
                               "code string, label string, a long, b long")
    parts = F.array(F.struct(F.lit("Betriebe").alias("label"), F.col("a").cast("decimal(20,4)").alias("value"),
                             F.lit(None).cast("string").alias("unit")),
                    F.struct(F.lit("Umsatz").alias("label"), F.col("b").cast("decimal(20,4)").alias("value"),
                             F.lit("Tsd. EUR").alias("unit")))
    rows = df.select(labelled_note("operator", F.col("code"), F.col("label")).alias("item"),
                     measures_note(parts, F.lit("Baugewerbe")).alias("prose"),
                     measures_note(F.filter(parts, lambda p: F.lit(False))).alias("empty")).collect()
    assert [tuple(r) for r in rows] == [
        ("operator:public|Öffentlich", "Baugewerbe; Betriebe: 1.234.567", None),
        ("operator:private|Privat", "Baugewerbe; Umsatz: 5 Tsd. EUR", None)]


def test_labels_lose_units_and_stay_whole(spark):
    from statwerk.functions.text import clean_label
    long = "x" * 250
    df = spark.createDataFrame([("Personalauszahlungen (Tsd. EUR)",), ("Zinsen in Tsd. EUR",), (None,), ("  ",),
                                (long,)], "label string")
    got = [r[0] for r in df.select(clean_label(F.col("label"))).collect()]
    assert got == ["Personalauszahlungen", "Zinsen", "Unknown", "Unknown", long]
