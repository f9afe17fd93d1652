"""Token counts equal the library's on whole texts, wherever pieces are cut."""

import os
import random

import pytest
from pyspark.sql import functions as F

from leadledger.llm.token_counts import PieceCounter, count_tokens, read_model


@pytest.fixture(scope="module")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_text(rng, size):
    """Texts made up for the tests: words, runs of one sign, other scripts, marks and blanks."""
    parts = ["the ", "straßen", "aaaa", "    ", "▁▁", "<s>", "\n\n", "漢字かな", "\U00012000", "\x00", "0123456789", "é", "é",
             "</s> ", ".", "\t", "antidisestablishment"]
    return "".join(rng.choice(parts) * rng.choice([1, 1, 1, 7]) for _ in range(size))


def test_pieces_count_like_whole_texts(model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    rng = random.Random(5)
    texts = [random_text(rng, rng.randrange(300)) for _ in range(150)] + ["", " ", "a" * 5000, " " * 5000, "=" * 999 + "b", "ab" * 3000]
    whole = [len(ids) for ids in PieceCounter(model).processor.encode(texts)]
    for piece, overlap in ((7, 1), (64, 4), (500, 50)):
        assert PieceCounter(model, piece, overlap).count(texts) == whole


def test_overlap_grows_where_texts_cannot_be_parted(model_path):
    with open(model_path, "rb") as file:
        counter = PieceCounter(file.read(), 10, 2)
    asked = []
    begins = counter._begins
    counter._begins = lambda text, low, high: asked.append(high - low) or begins(text, low, high)
    text = "a" * 100 + " b" * 20
    assert counter.count([text]) == [len(counter.processor.encode(text))]
    assert max(asked) > 100


def test_column_of_counts(spark, model_path):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "x " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("count", F.lit("kept"))
    model = read_model(spark, model_path)
    got = docs.withColumn("tokens", count_tokens(F.col("text"), model)).collect()
    processor = PieceCounter(model).processor
    assert sorted((r.doc_id or 0, r.tokens, r["count"]) for r in got) == sorted(
        (i or 0, len(processor.encode(t or "")), "kept") for i, t in rows)
    assert docs.limit(0).select(count_tokens(F.col("text"), model)).collect() == []
