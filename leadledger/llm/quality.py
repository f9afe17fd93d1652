"""Quality rules whose thresholds follow the data of each language and source.

Instead of one cutoff for all texts, every (language, source) gets an upper
limit for each share of a text that speaks against it.  The limits come from
quantile sketches, which tasks build in parallel and which merge without loss,
so small groups borrow the sketch of all texts of their language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.words import (byte_hashes, find_words, mix, row_ranges, text_array, text_bytes, text_slices,
                                  window_hashes)
from leadledger.session import scratch_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_measures(text: Column) -> Column:
    """Struct of counts over a whole text; null and empty texts have zeros.

    n_words; word_chars: code points in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in three-word windows that the text has twice or more.
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        texts = text_array(column)
        parts = [_measure(texts.slice(low, high - low)) for low, high in text_slices(texts, 1 << 18)]
        columns = np.concatenate([np.empty((len(MEASURES), 0), np.int64), *parts], 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))

    return measure(text)


def _measure(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    words, rows = find_words(texts), len(texts)
    at = row_ranges(words.row, rows)

    def in_words(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return np.bincount(words.row, total[words.end] - total[words.start], rows).astype(np.int64)

    chars, symbols = in_words((data & 0xC0) != 0x80), in_words(_SYMBOL[data])
    start = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, bounds[:-1]]))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = np.maximum(start, end - (data[end - 1] == 10)) if len(end) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(bounds, start, "right") - 1
    _, first = np.unique(_with_row(byte_hashes(data, start, end), row), return_index=True)
    lines = np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)
    return np.stack([np.diff(at), chars, symbols, lines, _repeated_words(words.value, words.row, rows)])


def _with_row(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated_words(value: np.ndarray, row: np.ndarray, rows: int, width: int = 3) -> np.ndarray:
    windows = window_hashes(value, width)
    whole = np.flatnonzero(row[:len(windows)] == row[width - 1:]) if len(windows) else np.empty(0, np.int64)
    _, which, times = np.unique(_with_row(windows[whole], row[whole]), return_inverse=True, return_counts=True)
    begin = whole[times[which] > 1]
    covered = np.zeros(len(value), bool)
    for shift in range(width):
        covered[begin + shift] = True
    return np.bincount(row[covered], minlength=rows)


class Share(NamedTuple):
    """A share of a text that speaks against it.

    Its spread is the distance from the median to the ``upper`` quantile, but at
    least ``least_spread``.
    """

    name: str
    part: str
    whole: str
    upper: float
    least_spread: float

    def value(self) -> Column:
        """The share itself, 0 for a text without words."""
        return F.coalesce(F.col(f"quality.{self.part}") / F.nullif(f"quality.{self.whole}", F.lit(0)), F.lit(0.0))


# Most texts have none of what is counted, so only upper quantiles tell groups apart.  The base rules take out texts
# made of repeats, so the far tail of repeats and lines is ordinary text; symbols have no base rule, and up to a quarter
# of a group may be full of them.
SHARES = (Share("symbols", "n_symbols", "word_chars", 0.75, 0.01),
          Share("repeats", "n_repeat_words", "n_words", 0.99, 0.05),
          Share("lines", "n_dup_lines", "n_words", 0.99, 0.02))
SKETCH_SIZE = 2000


def _fails_base() -> Column:
    return (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))


def adaptive_limits(measured: DataFrame, width: float = 4.0, least_texts: int = 200) -> DataFrame:
    """Upper limits (symbols, repeats, lines) of each (lang, source) of ``measured``.

    A limit lies ``width`` spreads (see ``Share``) above the median.  Only texts
    that pass the base rules count, and a group without any has no limits.  A
    group of fewer than ``least_texts`` such texts takes the merged sketches of
    its language, and a small language those of all texts.
    """
    sketches = measured.groupBy("lang", "source").agg(*[
        F.kll_sketch_agg_double(F.when(~_fails_base(), s.value()), SKETCH_SIZE).alias(s.name) for s in SHARES])
    merged = [F.kll_merge_agg_double(s.name).alias(s.name) for s in SHARES]

    def limits(sketch: DataFrame, *keys: str) -> DataFrame:
        def limit(share: Share):
            middle, high = (F.kll_sketch_get_quantile_double(share.name, F.lit(q)) for q in (0.5, share.upper))
            return middle + width * F.greatest(high - middle, F.lit(share.least_spread))
        texts = F.kll_sketch_get_n_double(SHARES[0].name)
        enough = texts >= least_texts
        return sketch.filter(texts > 0).select(*keys, F.struct(*[limit(s).alias(s.name) for s in SHARES]).alias("limits"),
                             enough.alias("enough"))

    own = limits(sketches, "lang", "source")
    by_language = limits(sketches.groupBy("lang").agg(*merged), "lang").select(
        F.col("lang").alias("_lang"), F.when(F.col("enough"), F.col("limits")).alias("_of_lang"))
    overall = limits(sketches.agg(*merged)).select(F.col("limits").alias("_of_all"))
    return (own.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(F.broadcast(overall))
            .select("lang", "source", F.coalesce(F.when(F.col("enough"), F.col("limits")), "_of_lang", "_of_all")
                    .alias("limits")))


def judge_quality(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """``docs`` with a struct ``quality``: the measures of ``text_measures``, ``base_failed`` and ``kept``.

    base_failed: under 50 words, or over half of them in repeated windows.
    Other texts are kept unless a share exceeds its group's adaptive limit.
    Null languages and sources are groups of their own.  A column ``quality``
    of ``docs`` is replaced; every other column and every row stays.
    """
    spark = docs.sparkSession
    measured = docs.withColumn("quality", text_measures(F.col(text_column)))
    path = scratch_path(spark, "quality-limits")
    adaptive_limits(measured.select("quality", F.col(lang_column).alias("lang"),
                                    F.col(source_column).alias("source"))).write.parquet(path)
    limits = spark.read.parquet(path).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    limits = limits.withColumnRenamed("limits", "_limits")
    failed = _fails_base()
    within = [s.value() <= F.col(f"_limits.{s.name}") for s in SHARES]
    judged = measured.join(limits, F.col(lang_column).eqNullSafe(F.col("_lang"))
                           & F.col(source_column).eqNullSafe(F.col("_source")), "left")
    kept = ~failed & within[0] & within[1] & within[2]
    return judged.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept"))).drop(
        "_lang", "_source", "_limits")
