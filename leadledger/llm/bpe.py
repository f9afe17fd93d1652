"""Byte-level BPE by a token automaton compiled from the merge list.

The automaton reads tokens and accepts just the token sequences that BPE
yields.  It starts with one state and an arc for every byte.  Each merge
(u, v) then applies one gadget: the state after u forks and loses its arc v,
and an arc uv joins every two arcs u, v that were a path.  So a state belongs
to the last token read, and what it has lost follows from the merges applied
before the fork.  Each word has a single accepted path, which encoding finds by
looking up transitions; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.words import text_array

#: Words kept with their ids by one Python worker.
CACHED_WORDS = 800_000
_NEVER = 1 << 60
_FIRST_LATER_SCRIPT = 0x558
_BLANKS = "\t-\r \x85\xa0"  # the separators U+001C to U+001F are none, unlike in Python's own class
_LATER_SCRIPTS = re.compile(f"[^\0-{chr(_FIRST_LATER_SCRIPT - 1)}]")


def _split_pattern() -> re.Pattern:
    """How byte-level BPE splits texts of the first scripts: endings, letters, numbers, other signs, blanks."""
    def kind(initial: str) -> str:
        return "".join(chr(c) for c in range(_FIRST_LATER_SCRIPT) if unicodedata.category(chr(c))[0] == initial)
    letters, numbers = kind("L"), kind("N")
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{_BLANKS}{letters}{numbers}]+"
                      rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")


_PIECES = _split_pattern()


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """States, arcs and labels for one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list, added: dict[str, int]):
        letters = _byte_letters()
        self.labels = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, number in vocabulary.items():
            self.labels[number] = bytes(letters[c] for c in token)
        self.added = added
        self.arcs = {self.labels[vocabulary[c]]: vocabulary[c] for c in letters}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.born: dict[int, int] = {}
        self.lost: dict[tuple[int, int], int] = {}
        for step, pair in enumerate(merges):
            u, v = pair.split(" ") if isinstance(pair, str) else pair
            self._merge(vocabulary[u], vocabulary[v], vocabulary[u + v], step)
        lengths: dict[bytes, set[int]] = {}
        for label in self.arcs:
            lengths.setdefault(label[:3], set()).add(len(label))
        self.lengths = {start: tuple(sorted(found | {1, 2}, reverse=True)) for start, found in lengths.items()}
        for token, number in added.items():
            self.labels[number] = token.encode()

    @classmethod
    def from_json(cls, text: str) -> TokenAutomaton:
        """From a tokenizer file with byte-level BPE and no normalizer."""
        spec = json.loads(text)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE without a normalizer is supported")
        return cls(spec["model"]["vocab"], spec["model"]["merges"],
                   {token["content"]: token["id"] for token in spec["added_tokens"]})

    def _merge(self, u: int, v: int, joined: int, step: int) -> None:
        if self._has_arc(u, v, step) and joined not in self.born:
            self.left[joined], self.right[joined], self.born[joined] = u, v, step
            self.arcs[self.labels[joined]] = joined
        self.lost.setdefault((u, v), step)

    def _has_arc(self, last: int, token: int, before: int = _NEVER) -> bool:
        """Whether the state after ``last`` has the arc ``token``, with the merges ``before`` a step.

        A state keeps the losses of the state it forked from up to the fork,
        and an arc was only added where the arc of its left part was left.
        """
        forked = before
        while True:
            part, added = token, before
            while True:
                step = self.lost.get((last, part), _NEVER)
                if step < forked and step <= added and step < before:
                    return False
                if part not in self.left:
                    break
                part, added = self.left[part], self.born[part]
            if last not in self.right:
                return True
            last, forked = self.right[last], self.born[last]

    @cached_property
    def transitions(self) -> dict[int, bool]:
        """Transitions looked up so far."""
        return {}

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens on the accepted path of a word; longer arcs are tried first."""
        arcs, known, lengths, end = self.arcs, self.transitions, self.lengths, len(word)
        path, dead, at, untried = [], set(), 0, [iter(self.lengths.get(word[:3], (2, 1)))]
        while at < end:
            for length in untried[-1]:
                to = at + length
                if to > end or to in dead or (token := arcs.get(word[at:to])) is None:
                    continue
                if path:
                    follows = known.get(path[-1] << 20 | token)
                    if not (self._follows(path[-1], token) if follows is None else follows):
                        continue
                path.append(token)
                at = to
                untried.append(iter(lengths.get(word[at:at + 3], (2, 1))))
                break
            else:
                untried.pop()
                dead.add(at)
                at -= len(self.labels[path.pop()])
        return path

    def _follows(self, last: int, token: int) -> bool:
        if len(self.transitions) > 2_000_000:
            self.transitions.clear()
        found = self.transitions[last << 20 | token] = self._has_arc(last, token)
        return found

    @cached_property
    def words(self) -> _Words:
        return _Words(self)

    @cached_property
    def splitter(self):
        from tokenizers.pre_tokenizers import ByteLevel
        return ByteLevel(add_prefix_space=False)

    def _pieces(self, text: str) -> list[str]:
        if _LATER_SCRIPTS.search(text):  # Unicode versions disagree on which of these are letters
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return _PIECES.findall(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if not any(token in text for token in self.added):
            return b"".join(map(self.words.__getitem__, self._pieces(text)))
        parts = re.split("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")", text)
        return b"".join(np.int32(self.added[part]).tobytes() if i % 2 else
                        b"".join(map(self.words.__getitem__, self._pieces(part))) for i, part in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class _Words(dict):
    """Ids of words as bytes, found on first use."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        found = self[word] = array("i", self.automaton.encode_word(word.encode())).tobytes()
        return found


class BpeTokenizer:
    """Columns of token ids from texts, and back.  The vocabulary file is read once, by the driver."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.shared = spark.sparkContext.broadcast(TokenAutomaton.from_json(file.read()))

    def encode(self, text: Column) -> Column:
        """Token ids of each text; null and empty texts have none.

        Strings of added tokens (end of text) in a text become these tokens.
        """
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(column: pa.Array) -> pa.Array:
            automaton = shared.value
            ids = [automaton.encode(text.as_py()) for text in text_array(column)]
            ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; null ids give an empty text."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode(column: pa.Array) -> pa.Array:
            return pa.array([shared.value.decode(row.values.to_numpy().tolist() if row.is_valid else [])
                             for row in column], pa.string())

        return decode(ids)
