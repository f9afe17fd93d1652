"""Secret scan: a trigram index picks the texts that each rule's regex must read.

Every batch of texts is one segment of the index.  A rule's regex implies a
Boolean query on trigrams: strings that any match must contain.  The segment's
postings (trigram -> texts) answer the queries, and only candidate texts are
read by the regex.  A rule whose matches need no fixed trigram reads all texts.
"""

from __future__ import annotations

import re
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.words import text_array, text_bytes, text_slices

SPANS = "array<struct<kind:string,start:int,end:int>>"
_MOST_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: its regex, and how long a match's ``group`` must be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets in a text: (kind, start, end) by start, then in the rules' order.

    Places count code points, the end is exclusive.  Matches of one kind don't
    overlap; those of different kinds may.  Null and empty texts have none.
    """
    queries = [trigram_query(rule) for rule in rules]

    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        texts, found = text_array(column), []
        patterns = [rule.compiled() for rule in rules]
        for low, high in text_slices(texts):
            segment = texts.slice(low, high - low)
            index = Segment(segment, queries)
            wanted = [index.candidates(query) for query in queries]
            spans = [[] for _ in range(high - low)]
            for order, (rule, pattern, rows) in enumerate(zip(rules, patterns, wanted, strict=True)):
                for row in rows.tolist():
                    spans[row] += [(m.start(), order, m.end()) for m in pattern.finditer(segment[row].as_py())
                                   if m.end(rule.group) - m.start(rule.group) >= rule.least]
            found += [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(s)]
                      for s in spans]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return scan(text)


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping secrets become one mask.

    Rows, order of columns and all other columns stay; a null text stays null.
    """
    text = F.col(text_column)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["text"], gap, F.lit(mask)).alias("text"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text")))

    masked = F.aggregate("_secrets", start, step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return (docs.withColumn("_secrets", find_secrets(text))
            .withColumn(text_column, F.when(F.size("_secrets") > 0, masked).otherwise(text)).drop("_secrets"))


def trigram_query(rule: Rule) -> list[set[frozenset[str]]]:
    """Trigrams, in lower case, of which every match has some: all clauses, of each one alternative in full."""
    clauses: list[set[frozenset[str]]] = []
    _end_strings(_walk(_parser.parse(rule.pattern), {""}, clauses), clauses)
    return clauses


def _end_strings(strings: set[str], clauses: list) -> None:
    if min(map(len, strings)) >= 3:
        clauses.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)})


def _walk(items, strings: set[str], clauses: list) -> set[str]:
    """Extend the possible ends of a match's text so far; what ends them adds their trigrams as a clause."""
    for kind, value in items:
        added = _strings_of(kind, value)
        if added is None or len(added) * len(strings) > _MOST_STRINGS:
            _end_strings(strings, clauses)
            if kind is op.MAX_REPEAT and value[0] > 0:
                _end_strings(_walk(value[2], {""}, clauses), clauses)
            elif kind is op.SUBPATTERN:
                _end_strings(_walk(value[3], {""}, clauses), clauses)
            strings = {""}
        else:
            strings = {a + b for a, b in product(strings, added)}
    return strings


def _strings_of(kind, value) -> set[str] | None:
    """All strings that a part of a regex matches, or None if they are many."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _sequence(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _sequence(items) -> set[str] | None:
    strings = {""}
    for kind, value in items:
        added = _strings_of(kind, value)
        if added is None or len(added) * len(strings) > _MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, added)}
    return strings


class Segment:
    """Inverted index of one segment of texts for the trigrams that queries ask for."""

    def __init__(self, texts: pa.Array, queries: list[list[set[frozenset[str]]]]):
        wanted = sorted({t for query in queries for clause in query for part in clause for t in part if t.isascii()})
        data, bounds = text_bytes(texts)
        folded = np.arange(256, dtype=np.int32)
        folded[65:91] += 32
        code = folded[data]
        code = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
        known = np.zeros(1 << 24, np.uint8) if len(wanted) < 256 else np.zeros(1 << 24, np.uint16)
        for number, trigram in enumerate(wanted, 1):
            known[int.from_bytes(trigram.encode(), "big")] = number
        number = known[code]
        at = np.flatnonzero(number)
        pairs = np.unique((number[at].astype(np.int64) << 32) | (np.searchsorted(bounds, at, "right") - 1))
        cuts = np.searchsorted(pairs >> 32, np.arange(1, len(wanted) + 2))
        self.rows = np.arange(len(texts))
        self.postings = {t: pairs[a:b] & 0xFFFFFFFF for t, a, b in zip(wanted, cuts, cuts[1:], strict=False)}

    def candidates(self, query: list[set[frozenset[str]]]) -> np.ndarray:
        """Rows that meet a query; all rows for one without clauses."""
        rows = self.rows
        for clause in query:
            met = [self._all_of(part) for part in clause]
            rows = np.intersect1d(rows, np.unique(np.concatenate(met)), assume_unique=True)
        return rows

    def _all_of(self, trigrams: frozenset[str]) -> np.ndarray:
        rows = self.rows
        for postings in sorted((self.postings.get(t, self.rows) for t in trigrams), key=len):
            rows = np.intersect1d(rows, postings, assume_unique=True)
        return rows
