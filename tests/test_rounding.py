"""Two-place rounding must equal Python's round(x, 2) on every double."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from aerostat.functions.jsonfmt import json_decimal, labelled_json
from aerostat.functions.numeric import round2


def _round_all(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    return [r[0] for r in df.orderBy("i").select(round2("x")).collect()]


def test_known_cases(spark):
    xs = [1 / 8, 107 / 40, 1 / 40, 201 / 200, -0.125, 2.675, 0.005, -0.001, 0.0, None]
    got = _round_all(spark, xs)
    for x, g in zip(xs, got):
        if x is None:
            assert g is None
        else:
            assert g == round(x, 2) and math.copysign(1, g) == math.copysign(1, round(x, 2)), x


def test_integer_ratios_match_python(spark):
    rnd = random.Random(7)
    xs = [rnd.randint(-100000, 100000) / rnd.randint(1, 2000) for _ in range(20000)]
    assert _round_all(spark, xs) == [round(x, 2) for x in xs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=200))
def test_random_doubles_match_python(spark, xs):
    assert _round_all(spark, xs) == [round(x, 2) for x in xs]


def test_json_numbers_like_python(spark):
    import json

    xs = [10.0, 0.12, -3.0, 2.13, 0.5, -0.07, 1234567.89, None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    got = [r[0] for r in df.orderBy("i").select(json_decimal("x")).collect()]
    assert got == [json.dumps(x) for x in xs]
    label = "Retard moyen d'airfrance"
    one = df.where("i = 4").select(labelled_json("x", label)).first()[0]
    assert one == json.dumps({label: 0.5}, separators=(",", ":"))
