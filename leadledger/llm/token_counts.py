"""Token counts of texts of any length, as a sentencepiece model gives them.

A huge text is encoded in overlapping pieces with offsets.  Two pieces are
spliced where both have a token begin and no token of the vocabulary holds the
two characters next to that place: no merge can ever join them, whatever stands
around them, so the tokens on each side are those of the whole text.  Where an
overlap holds no such place, it is made twice as long until one is found or the
text ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.words import text_array, text_slices

#: Characters of a piece of a huge text, and of the first overlap tried.
PIECE, OVERLAP = 1 << 16, 128
_BLANK = "▁"


class PieceCounter:
    """Counts the tokens of texts by one model, given as the bytes of its file."""

    def __init__(self, model: bytes, piece: int = PIECE, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.processor = SentencePieceProcessor(model_proto=model)
        self.piece, self.overlap = piece, overlap
        spec = ModelProto.FromString(model)
        tokens = [p.piece for p in spec.pieces if p.type not in (p.UNKNOWN, p.CONTROL, p.BYTE)]
        self.joined = {t[i:i + 2] for t in tokens for i in range(len(t) - 1)}
        self.alphabet = {c for t in tokens for c in t}
        rules = spec.normalizer_spec
        #: Models that rewrite texts before they split them get every text whole.
        self.cuts = not (rules.precompiled_charsmap or rules.remove_extra_whitespaces
                         or spec.trainer_spec.treat_whitespace_as_suffix)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without begin and end marks."""
        short = [i for i, t in enumerate(texts) if not self.cuts or len(t) <= self.piece + self.overlap]
        counts = dict(zip(short, map(len, self.processor.encode([texts[i] for i in short], num_threads=1)), strict=True))
        return [counts[i] if i in counts else self._count_huge(t) for i, t in enumerate(texts)]

    def _begins(self, text: str, low: int, high: int) -> list[int]:
        """Where the tokens of text[low:high], encoded alone, begin in the text."""
        offsets = self.processor.encode(text[low:high], return_type="offset_mapping")["offsets"]
        return [low + begin for begin, _ in offsets]

    def _parted(self, text: str, place: int) -> bool:
        """Whether no merge can join the characters before and after ``place``."""
        before, after = text[place - 1:place + 1].replace(" ", _BLANK)
        return after in self.alphabet and before + after not in self.joined

    def _count_huge(self, text: str) -> int:
        total = low = counted = 0
        while True:
            shared, overlap = low + self.piece, self.overlap
            while True:
                high = shared + overlap
                here = self._begins(text, low, high)
                if high >= len(text):
                    return total + sum(begin >= counted for begin in here)
                common = set(here) & set(self._begins(text, shared, high))
                splice = next((p for p in sorted(common) if p > shared and self._parted(text, p)), None)
                if splice is not None:
                    break
                overlap *= 2
            total += sum(counted <= begin < splice for begin in here)
            low, counted = shared, splice


@lru_cache(maxsize=4)
def _counter(model: bytes, piece: int, overlap: int) -> PieceCounter:
    return PieceCounter(model, piece, overlap)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, at most some megabytes."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def count_tokens(text: Column, model: bytes, piece: int = PIECE, overlap: int = OVERLAP) -> Column:
    """The number of tokens of each text as a long; null and empty texts have none.

    It depends on the text alone, so repeated rows get equal counts and no
    other column is touched.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model, piece, overlap)
        for batch in batches:
            texts, counts = text_array(batch), []
            for low, high in text_slices(texts):
                counts += counter.count(texts.slice(low, high - low).to_pylist())
            yield pa.array(counts, pa.int64())
    return count(text)
