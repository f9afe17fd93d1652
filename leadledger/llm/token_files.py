"""Token files: a corpus as ids of a tokenizer, compressed by ``range_coder``.

A file holds a stretch of documents in order of their ids: a head with the
numbers of documents and tokens, the documents' ids and lengths, and blocks of
token ids, each coded on its own and with a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadledger.llm.blobs import read_blobs, write_blobs
from leadledger.llm.range_coder import decode_blocks, encode_blocks
from leadledger.llm.words import PACKED, bucket_count, text_array
from leadledger.session import scratch_path

BLOCK_IDS, LANES, CACHED_WORDS = 4096, 1024, 400_000
_HEAD = struct.Struct("<4sqqq")
_MARK, _NO_ID = b"TOK1", -(1 << 63)


class DamagedTokens(ValueError):
    """Raised when a block's ids don't match its checksum."""


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> str:
    """Write the token ids of all whole texts, each followed by ``end_id``; returns the new folder.

    Documents go in ascending order of id, null first, and of text where ids are
    equal.  Null and empty texts are a lone ``end_id``.  The tokenizer must
    treat blanks as mere word ends, since its words are encoded one by one.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(_Words(file.read()))
    base = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    path = scratch_path(spark, "token-files")
    write_blobs(base.repartitionByRange(bucket_count(base), "id").sortWithinPartitions("id", "text")
                .mapInArrow(lambda b: _files(b, shared, end_id), PACKED), path)
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, tokens) from the files of a folder, tokens as little-endian 32-bit integers.

    start counts the ids of all documents before.  The running sum that gives it
    has one row of 12 bytes for each file, and every task gets all of it, so that
    no token is shuffled.
    """
    files = read_blobs(spark, path, 0).withColumn("file", F.regexp_extract("path", r"/bucket=(\d+)/", 1).cast("int"))
    sizes = files.select("file", F.substring("payload", 1, _HEAD.size).alias("head")).mapInArrow(
        _count_tokens, "file int, size long")
    before = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    return (files.select("file", "payload").mapInArrow(_documents, "file int, doc_id long, place long, tokens binary")
            .join(F.broadcast(sizes.select("file", before.alias("before"))), "file")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "tokens"))


class _Words(dict):
    """Ids of words, as bytes, by a tokenizer of the tokenizers library that each worker loads once."""

    def __init__(self, spec: str):
        super().__init__()
        self.spec, self.tokenizer = spec, None

    def __reduce__(self):
        return _Words, (self.spec,)

    def ids(self, texts: list[list[bytes]]) -> list[bytes]:
        if self.tokenizer is None:
            from tokenizers import Tokenizer
            self.tokenizer = Tokenizer.from_str(self.spec)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list({word for words in texts for word in words if word not in self})
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.update(zip(new, (np.array(e.ids, np.uint32).tobytes() for e in encoded), strict=True))
        return [b"".join(map(self.__getitem__, words)) for words in texts]


def _files(batches: Iterator[pa.RecordBatch], shared, end_id: int) -> Iterator[pa.RecordBatch]:
    """One file for the documents of a partition."""
    docs, tokens, end = [], [], np.uint32(end_id).tobytes()
    for batch in batches:
        texts = text_array(batch.column(1))
        for low in range(0, len(texts), 256):
            words = [t.as_buffer().to_pybytes().split() if t.as_py() else [] for t in texts[low:low + 256]]
            tokens += [ids + end for ids in shared.value.ids(words)]
        docs.append(batch.column(0).fill_null(_NO_ID).to_numpy())
    if tokens:
        lengths = np.array([len(t) // 4 for t in tokens], np.uint32)
        payload = _pack_file(np.concatenate(docs), lengths, np.frombuffer(b"".join(tokens), np.uint32))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([0], pa.int32()),
                               pa.array([payload], pa.binary())], ["bucket", "kind", "payload"])


def _pack_file(docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // blocks)
    matrix = np.zeros(blocks * steps, np.int64)
    matrix[:len(ids)] = ids
    matrix = matrix.reshape(blocks, steps)
    coded = [block for low in range(0, blocks, LANES) for block in encode_blocks(matrix[low:low + LANES])]
    sums = np.array([zlib.crc32(row.astype(np.uint32)) for row in matrix], np.uint32)
    return b"".join([_HEAD.pack(_MARK, len(docs), len(ids), blocks), docs.astype(np.int64).tobytes(), lengths.tobytes(),
                     np.array([len(b) for b in coded], np.uint32).tobytes(), sums.tobytes(), *coded])


def _unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' ids, their lengths, and all token ids of a file."""
    _, docs, size, blocks = _HEAD.unpack_from(data)
    at, arrays = _HEAD.size, []
    for kind, n in (("i8", docs), ("u4", docs), ("u4", blocks), ("u4", blocks)):
        arrays.append(np.frombuffer(data, kind, n, at))
        at += arrays[-1].nbytes
    ids, lengths, bytes_of, sums = arrays
    ends = at + np.cumsum(bytes_of.astype(np.int64))
    coded = [data[end - n:end] for end, n in zip(ends.tolist(), bytes_of.tolist(), strict=True)]
    steps = -(-size // blocks)
    matrix = np.concatenate([decode_blocks(coded[low:low + LANES], steps) for low in range(0, blocks, LANES)])
    matrix = matrix.astype(np.uint32)
    if any(zlib.crc32(row) != known for row, known in zip(matrix, sums.tolist(), strict=True)):
        raise DamagedTokens("a block's ids don't match its checksum")
    return ids, lengths, matrix.reshape(-1)[:size]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [_HEAD.unpack(head.as_py())[2] for head in batch.column("head")]
        yield pa.record_batch([batch.column("file"), pa.array(sizes, pa.int64())], ["file", "size"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, payload in zip(batch.column("file"), batch.column("payload"), strict=True):
            docs, lengths, ids = _unpack_file(payload.as_py())
            ends = np.concatenate(([0], np.cumsum(lengths.astype(np.int64))))
            tokens = [ids[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
            yield pa.record_batch([pa.array([file.as_py()] * len(docs), pa.int32()), pa.array(docs, mask=docs == _NO_ID),
                                   pa.array(ends[:-1]), pa.array(tokens, pa.binary())],
                                  ["file", "doc_id", "place", "tokens"])
