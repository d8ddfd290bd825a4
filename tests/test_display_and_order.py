"""Display text and chronological ordering of period labels."""

from __future__ import annotations

from reelstar.functions.columns import display_value, episode_label, name_or_key
from reelstar.operators.ranking import chronological
from reelstar.schemas import ERAS


def test_display_values(spark):
    # Names, keys and titles made up for the test.
    df = spark.createDataFrame(
        [(7.5, 95.25, 1234567, "Ada", "nm1", "Show", 3, 123),
         (None, None, None, "", "nm2", "", None, 4)],
        "r double, rt double, v long, n string, k string, s string, se int, ep int",
    )
    out = df.select(
        display_value("r", "rating").alias("r"), display_value("rt", "runtime").alias("rt"),
        display_value("v", "count").alias("v"), name_or_key("n", "k").alias("name"),
        episode_label("s", "se", "ep").alias("label"),
    ).collect()
    assert tuple(out[0]) == ("7.50", "95.3", "1,234,567", "Ada", "Show S03E123")
    assert tuple(out[1]) == ("N/A", "N/A", "N/A", "nm2", " E04")


def test_chronological_periods(spark):
    labels = ["2010s", "All Time", "1890s", "1990", "1874"] + [label for _, label in ERAS][::-1]
    df = spark.createDataFrame([(x,) for x in labels], "time_period string")
    got = [r[0] for r in chronological(df).collect()]
    eras = [label for _, label in ERAS]
    assert got[0] == "All Time"
    assert [g for g in got if g in eras] == eras
    numeric = [g for g in got if g not in eras and g != "All Time"]
    assert numeric == ["1874", "1890s", "1990", "2010s"]
