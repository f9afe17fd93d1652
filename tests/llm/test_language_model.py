import math
import random
from collections import Counter

import pytest

from brute import lower_ascii, words
from leadledger.llm import language_model

SCHEMA = "doc_id long, text string, scores long"


def tokens(text):
    return [*words(lower_ascii(text)), None]


def discounts(times):
    n = [list(times).count(i) for i in range(5)]
    if not all(n[1:]):
        return [0, 0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    return [0, *[min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3)]]


def expected(train, texts):
    """Scores by the textbook formulas on plain dictionaries."""
    pairs, single = Counter(), Counter()
    for t in map(tokens, train):
        single.update(t)
        pairs.update(zip(["<begin>", *t], t))
    before = Counter(w for _, w in pairs)
    context = Counter()
    for (v, _), n in pairs.items():
        context[v] += n
    high, low = discounts(pairs.values()), discounts(before.values())
    left = {v: sum(high[min(n, 3)] for (u, _), n in pairs.items() if u == v) / context[v] for v in context}
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs)
    total = single.total()

    def p(v, w):
        lower = (before[w] - low[min(before[w], 3)]) / len(pairs) + spare / (len(single) + 1)
        return (pairs[v, w] - high[min(pairs[v, w], 3)]) / context[v] + left[v] * lower if v in context else lower

    out = []
    for t in map(tokens, texts):
        out.append((len(t), sum(single[w] > 0 for w in t),
                    sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in t),
                    sum(math.log10(p(v, w)) for v, w in zip(["<begin>", *t], t))))
    return total, out


@pytest.mark.parametrize("frequent", [1, 5, 2000])
def test_scores_equal_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(3)
    vocabulary = [f"W{i}" for i in range(60)]
    texts = [None, "", " ", "the THE the", *[" ".join(
        rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randrange(80))) for _ in range(60)]]
    train = texts[:40]
    model = language_model.train(spark.createDataFrame([(i, t, 0) for i, t in enumerate(train)], SCHEMA))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r.scores) for r in model.score(docs).orderBy("doc_id").collect()]
    total, want = expected(train, texts)
    assert model.tokens == total
    for a, b in zip(got, want, strict=True):
        assert a[:2] == b[:2]
        assert a[2:] == pytest.approx(b[2:])


def test_untrained_model_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 0)], SCHEMA)
    model = language_model.train(docs.limit(0))
    scores = model.score(docs).first().scores
    assert scores[:2] == (3, 0) and math.isfinite(scores.score)
    assert model.score(docs.limit(0)).collect() == []
