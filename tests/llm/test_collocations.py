"""Collocations equal a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from brute import lower_ascii
from leadledger.llm.collocations import mine_collocations

SCHEMA = "text string, lang string, phrase long, score long"


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", lower_ascii(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    frequent = {p: c for p, c in counts.items() if c >= least}
    out = []
    for lang in totals:
        found = []
        for (of, *words), a in frequent.items():
            if of != lang or len(words) < 2:
                continue
            inside = any(len(q) - 1 > len(words) and q[0] == lang and 100 * c >= 80 * a and
                         any(list(q[i:i + len(words)]) == words for i in range(1, len(q) - len(words) + 1))
                         for q, c in frequent.items())
            if not inside:
                cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def texts(count, seed):
    """Texts made up for the test: common phrases among words of a small vocabulary."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "é", "ÉA", "漢字", "of", "the", "a", "b"]
    common = ["new York city hall", "of the", "the end", "red\tfish.blue fish", "x  y z"]
    rows = []
    for _ in range(count):
        parts = [rng.choice(common) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        rows.append((rng.choice([" ", " ", ", ", "\n"]).join(parts), rng.choice(["en", "en", None, "und", "vi"]), 1, 2))
    return rows


@pytest.mark.parametrize("count, least, top", [(400, 7, 12), (60, 3, 2000), (5, 30, 5)])
def test_equals_plain_count(spark, count, least, top):
    rows = texts(count, count) + [(None, "en", 1, 2), ("", None, 1, 2), ("a b " * 3000, "long", 1, 2)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, mine_collocations(docs, least, top).collect())) == plain(rows, least, top)


def test_words_that_name_languages(spark):
    rows = [("de en de vi und en en vi de und", lang, 1, 2) for lang in ("de", "en", None, "vi", "") for _ in range(len(lang or "") + 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, mine_collocations(docs, 2).collect())) == plain(rows, 2, 2000)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_collocations(spark.createDataFrame([(None, None, 1, 2)], SCHEMA)).collect() == []
