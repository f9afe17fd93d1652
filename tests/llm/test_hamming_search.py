import random

import pytest

from leadledger.llm import hamming_search
from leadledger.llm.hamming_search import nearest_codes, sign_code

SCHEMA = "id long, code long, rank string"


def invented_codes(n, seed):
    """Codes made up for the test: some at random, some near each other, some equal."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = []
    for i in range(n):
        code = rng.getrandbits(64) if i % 3 else centres[i % 5]
        if i % 2:
            for _ in range(rng.randrange(6)):
                code ^= 1 << rng.randrange(64)
        codes.append(code - (1 << 64) if code >> 63 else code)
    return codes


@pytest.mark.parametrize("index_rows", [1 << 20, 60])
def test_equals_brute_force(spark, monkeypatch, index_rows):
    monkeypatch.setattr(hamming_search, "INDEX_ROWS", index_rows)
    codes = invented_codes(200, 5)
    rows = [(i, c, "x") for i, c in enumerate(codes)] + [(None, 5, None), (500, None, None), (3, codes[3], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_codes(table, table.filter("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
    want = {q: sorted((((codes[q] ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7]
            for q in range(0, 200, 20)}
    assert got == want


def test_few_codes_and_empty_table(spark):
    table = spark.createDataFrame([(1, 0, ""), (2, -1, "")], SCHEMA)
    assert [tuple(r)[:3] for r in nearest_codes(table, table.filter("id = 1")).collect()] == [(1, 2, 64)]
    assert nearest_codes(table.limit(0), table.limit(0)).collect() == []


def test_sign_code(spark):
    got = spark.sql("select array(1f, -1f, 0f, 2f) v").select(sign_code("v").alias("c")).first().c
    assert got == 0b1001


def test_vectors_too_long_for_a_code_are_an_error(spark):
    table = spark.createDataFrame([([1.0] * 65,)], "vector array<double>")
    with pytest.raises(Exception, match="64 numbers at most"):
        table.select(sign_code(table.vector)).collect()
