import random

import numpy as np
import pyarrow as pa
import pytest

from brute import words
from leadledger.llm import passage_dedup
from leadledger.llm.passage_dedup import remove_repeats
from leadledger.llm.words import find_words, window_hashes

SCHEMA = "doc_id long, text string, kept long"


def expected(rows, width):
    seen, out = set(), {}
    for i, text in sorted(rows):
        found, gone = words(text), set()
        for at in range(len(found) - width + 1):
            window = tuple(found[at:at + width])
            if window in seen:
                gone |= set(range(at, at + width))
            seen.add(window)
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


@pytest.mark.parametrize(("width", "seed"), [(20, 1), (20, 2), (9, 3), (5, 4)])
def test_equals_brute_force(spark, width, seed):
    rng = random.Random(seed)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.choice([width - 1, width, width + 1, 3 * width]))) for _ in range(5)]
    texts = [None, "", "  \n", "a", "é\n" * 50, passages[3], passages[3]]
    for _ in range(80):
        parts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=rng.randrange(40))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(
            [parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 7) for i, t in reversed(rows)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, width=width).collect()}
    assert got == expected(rows, width)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, 0), (4, text, 0), (4, text, 0), (5, text + " x", 0)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (5, 30)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_windows_whose_hashes_agree_in_half_of_their_bits_stay(spark):
    line = "this notice stands in many of the texts and is followed by one word that differs in each of"
    texts = [f"{line} w17868", f"{line} w38981"]
    first, second = (int(window_hashes(find_words(pa.array([t], pa.large_string())).value, 20)[0]) for t in texts)
    assert first != second and (first ^ second) % (1 << 32) == 0
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(2, "doc_id")
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0]


def test_windows_around_a_common_line_are_dealt_to_all_buckets(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(passage_dedup, "pack",
                        lambda keys, columns, buckets, kind, dealt_by=None: dealt.append(dealt_by))
    rng, line = random.Random(8), " ".join(f"common{i}" for i in range(18))
    texts = [f"{rng.random()} {rng.random()} {line} {rng.random()} {rng.random()}" for _ in range(3000)]
    base = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    common = passage_dedup._common_anchors(base, 20, 16)
    list(passage_dedup._windows(base.toArrow().to_batches(), 20, 16, common))
    buckets = np.bincount(np.concatenate([keys for keys in dealt if keys is not None]) >> np.uint64(60), minlength=16)
    assert buckets.max() < 2 * buckets.mean()
