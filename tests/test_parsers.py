"""Feed value parsers against plain-Python statements of the same rules.

Inputs are generated strings mixing digits, signs, points, commas, letters, null
tokens and Unicode white space; each batch of examples is checked in one Spark job.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstar.functions.columns import list_tokens, present, to_int, to_rating
from reelstar.schemas import NULL_TOKENS

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
SPACES = [" ", "\t", " ", " ", "　", "\x1c"]
pieces = st.sampled_from(["0", "1", "7", "95", ".", "-", ",", "a", "Drama", "nm1", "NA", "\\N"] + SPACES)
values = st.one_of(st.sampled_from(NULL_TOKENS), st.lists(pieces, max_size=8).map("".join))


def py_present(s):
    return None if s is None or s in NULL_TOKENS else s


def py_int(s):
    s = py_present(s)
    if s is None or not NUMBER.fullmatch(s):
        return None
    v = int(s.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def py_rating(s):
    s = py_present(s)
    if s is None or not NUMBER.fullmatch(s):
        return None
    v = Decimal(s).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return v if abs(v) < 100 else None


def py_tokens(s):
    s = py_present(s)
    if s is None:
        return None
    out = []
    for t in s.split(","):
        t = t.strip()
        if t and t not in out:
            out.append(t)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(values, min_size=1, max_size=40))
def test_parsers_match_rules(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "s string")
    rows = df.select(
        "s", present("s").alias("p"), to_int("s").alias("i"), to_rating("s").alias("r"),
        list_tokens("s").alias("t"),
    ).collect()
    for r in rows:
        assert r["p"] == py_present(r["s"])
        assert r["i"] == py_int(r["s"])
        assert r["r"] == py_rating(r["s"])
        got = r["t"]
        assert (sorted(got) if got is not None else None) == \
            (sorted(py_tokens(r["s"])) if py_tokens(r["s"]) is not None else None), r["s"]
