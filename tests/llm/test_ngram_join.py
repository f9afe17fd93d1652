import random

import pytest

from brute import components, lower_ascii, words
from leadledger.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, width):
    found = words(lower_ascii(text))
    if not found:
        return set()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))}


def expected(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = components(ids, links)
    return {i: (len(sets[i]), label[i]) for i in ids}


def invented_documents(seed, bases=12, copies=14):
    """Texts made up for the test: random words, with copies that differ in up to a tenth of them."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(bases):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 9, 30, 90, 300]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  \t"]).join(copy))
    return texts


@pytest.mark.parametrize(("width", "percent", "seed"), [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_components_equal_brute_force(spark, width, percent, seed):
    texts = [None, "", " \n", "One", "ONE", "é É", "é é", *invented_documents(seed)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(
        docs, width=width, percent=percent).collect()}
    assert got == expected(rows, width, percent)


def test_group_larger_than_a_block_and_repeated_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr("leadledger.llm.ngram_join.BLOCK", 5)
    rows = list(enumerate(invented_documents(7, bases=2, copies=40)))
    docs = spark.createDataFrame([(i, t, None) for i, t in rows] + [(None, rows[0][1], None), (3, "alone", None)], SCHEMA)
    got = [tuple(r) for r in near_duplicates(docs, width=4, percent=85).collect()]
    want = expected(rows, 4, 85)
    assert len(got) == len(rows) + 2
    assert {i: (n, c) for i, n, c in got if i is not None and (i, n) != (3, 1)} == {
        i: v for i, v in want.items() if (i, v[0]) != (3, 1)}
    assert [c for i, _, c in got if i is None] == [None]


def test_chain_over_many_blocks(spark, monkeypatch):
    """Texts made up for the test: each changes one word of the one before, so only neighbours link."""
    monkeypatch.setattr("leadledger.llm.ngram_join.BLOCK", 5)
    monkeypatch.setattr("leadledger.llm.ngram_join.UNIONS_AT_ONCE", 3)
    rng, text, rows = random.Random(11), [f"w{i}" for i in range(70)], []
    for i in range(60):
        text[rng.randrange(70)] = f"new{i}" if i % 20 else " ".join(f"break{i}-{k}" for k in range(12))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, width=4, percent=85).collect()}
    assert got == expected(rows, 4, 85)
    assert len({component for _, component in got.values()}) < 30


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
