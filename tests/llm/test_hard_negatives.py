"""Hard negatives equal a plain search over all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from leadledger.llm import box_tree
from leadledger.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows):
    points, known = [], {}
    for name, vector, label, _ in rows:
        if None not in (name, vector, label) and all(x is not None and abs(x) < float("inf") for x in vector):
            known.setdefault(name, []).append((label, [int(256 * x // 1) for x in vector]))
    points = {name: min(found) for name, found in known.items()}
    out = []
    for a, (label, v) in points.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, m == label) for b, (m, w) in points.items() if b != a)
        for ps, p, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and 30 * -ps <= 100 * -s[0] <= 90 * -ps][:10]
            out += [(a, p, i + 1, n, -ps, -ns) for i, (ns, n, _) in enumerate(fit)]
    return sorted(out)


def vectors(count, width, seed):
    """Vectors made up for the test, many of them equal."""
    rng = random.Random(seed)
    few = [[rng.randrange(-128, 256) / 256 for _ in range(width)] for _ in range(max(count // 3, 1))]
    return [(i, rng.choice(few), rng.randrange(3), "x") for i in range(count)]


@pytest.mark.parametrize("count, width", [(700, 8), (90, 2), (9, 1)])
def test_equals_plain_search(spark, monkeypatch, count, width):
    monkeypatch.setattr(box_tree, "SLAB", (200, 200))
    monkeypatch.setattr(box_tree, "BLOCK", 40)
    rows = vectors(count, width, count)
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = vectors(60, 4, 1) + [(None, [1.0] * 4, 1, ""), (100, None, 1, ""), (110, [1.0] * 4, None, ""), (120, [nan] * 4, 1, ""),
                                (130, [inf] * 4, 1, ""), (140, [None] * 4, 1, ""), (0, [0.5] * 4, 2, ""), (150, [0.5], 2, ""), (160, [], 2, "")]
    rows += rows[:20]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows)
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
    single = spark.createDataFrame([(0, [], 1, "")], SCHEMA)
    assert mine_negatives(single, F.col("id") % 10 == 0).count() == 0
