"""Exact medians against sorting, and names whose spellings agree."""

from __future__ import annotations

import random
from statistics import median

import pytest

from mercato.functions.text import plain_name
from mercato.operators.medians import exact_medians


def test_medians_of_odd_and_even_groups(spark):
    rng = random.Random(1)
    groups = {f"g{n}": [round(rng.choice([rng.gauss(0, 3), -1.5, 2.0]), 3) for _ in range(n)] for n in range(1, 40)}
    groups["hot"] = [k / 7 for k in range(5000)]
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double").repartition(4)
    got = {r.g: r["median"] for r in exact_medians(df, ["g"], "v", 0.5).collect()}
    assert got == pytest.approx({g: median(v) for g, v in groups.items()})


@pytest.mark.parametrize(
    "name,plain",
    [
        ("São Paulo", "sao paulo"),
        ("  SAO \t\n PAULO" + chr(0xA0), "sao paulo"),
        ("sa" + "o" + chr(0x303) + " paulo", "sao paulo"),
        ("İzmir", "izmir"),
        ("Łódź", "łodz"),
        (chr(0x3000) + chr(0x2003), None),
        (chr(0x301), None),
        ("", None),
        (None, None),
    ],
)
def test_spellings_of_a_name_agree(name, plain):
    assert plain_name(name) == plain
