"""Token-id files: every text encoded, its ids packed into blocks, documents in the order of their keys.

A file is a Parquet part whose rows are blocks.  A block holds whole documents: their keys,
their numbers of ids, the packed ids (see ``packing``) and how many ids stand before it in
its file.  So any block decodes alone, and files can be read, retried and committed by Spark.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm import arrays, packing
from pagetables.llm.pieces import ChunkIds, text_ids

BLOCK_CHARS = 500_000
#: Distinct chunks that a worker keeps, with about 200 bytes each.
KEPT_CHUNKS = 1_000_000
#: New chunks that the tokenizer gets as one text, which costs less than a text for each.
JOINED = 50

#: White space as the tokenizers' split pattern has it.
_SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def cut(text: str) -> list[str]:
    """White space and the word after it, in turn; a byte-level split pattern never joins two of these."""
    return _CHUNKS.findall(text)


def quick_cut(text: str) -> list[str]:
    """The same for texts with single spaces: a cut before each space."""
    return text.replace(" ", "\0 ").removeprefix("\0").split("\0")


class _Unsafe(Exception):
    """Some space follows other white space, so a cut before it may be wrong."""


class Encoder:
    """Ids of texts by a tokenizers file with a byte-level split, each distinct chunk encoded once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        # Spark already keeps every core busy, so the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        size = self.tokenizer.get_vocab_size()
        #: Whether a token starts with a space, which a byte-level vocabulary writes as Ġ.
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.quick, self.exact = ChunkIds(self._checked, KEPT_CHUNKS), ChunkIds(self._encode, 100_000)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _checked(self, chunks: list[str]) -> list[list[int]]:
        if any(not x or x[-1].isspace() for x in chunks):
            raise _Unsafe
        spaced, first = [x for x in chunks if x[0] == " "], [x for x in chunks if x[0] != " "]
        known = dict(zip(spaced, self._joined(spaced))) | dict(zip(first, self._encode(first)))
        return [known[x] for x in chunks]

    def _joined(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks that hold one space each, their first character: encoded together, cut before each space."""
        ids = [i for x in self._encode(["".join(chunks[i:i + JOINED]) for i in range(0, len(chunks), JOINED)]) for i in x]
        starts = np.flatnonzero(self.opens[np.array(ids, np.int64)]).tolist()
        if len(starts) != len(chunks):
            return self._encode(chunks)
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each one has."""
        if not any("\0" in x for x in texts if x):
            try:
                return text_ids(texts, quick_cut, self.quick)
            except _Unsafe:
                pass
        return text_ids(texts, cut, self.exact)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """The encoder of this worker process, whose chunks the next task finds again."""
    return Encoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, text: str = "text",
                      key: str = "doc_id") -> None:
    """Encode each text, append ``end_id``, and write all ids below ``path`` in the order of the keys.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; this process reads it
    and sends it to the tasks.  Null texts are empty.  Rows without a key come first; rows with
    equal keys stand in the order of their texts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    key_type = docs.schema[key].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file_no, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(batch):
                so_far = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, so_far + BLOCK_CHARS, "right")))
                rows = batch.slice(first, last - first)
                flat, n = encode(rows.column(1).to_pylist())
                flat, n = np.insert(flat, np.cumsum(n), end_id), n + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([file_no], pa.int32()), pa.array([before], pa.int64()), pa.array([len(flat)], pa.int64()),
                    arrays.lists(rows.column(0), [len(rows)]), arrays.lists(pa.array(n, pa.int64()), [len(rows)]),
                    pa.array([packing.pack(flat).astype("<u8").tobytes()], pa.binary()),
                ], ["file_no", "before", "n_ids", "keys", "lengths", "words"])
                before += len(flat)
                first = last

    schema = T.StructType([
        T.StructField("file_no", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("keys", T.ArrayType(key_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType())])
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(blocks, schema)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: key, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, ids.

    ``ids_crc32`` is the CRC-32 of the document's ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One small row per file, so it can be broadcast: how many ids stand in the files before it.
    files = blocks.groupBy("file_no").agg(F.sum("n_ids").alias("n"))
    files = files.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("files_before"))
    placed = blocks.join(F.broadcast(files), "file_no").select((F.col("files_before") + F.col("before")).alias("start"),
                                                  "n_ids", "keys", "lengths", "words")
    key_type = blocks.schema["keys"].dataType.elementType

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, n_ids, keys, lengths, words = (batch.column(c)[i] for c in range(5))
                ids = packing.unpack(np.frombuffer(words.as_py(), "<u8"), n_ids.as_py()).astype("<u4")
                n = lengths.values.to_numpy()
                ends = np.cumsum(n)
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * (b - m):4 * b]) for b, m in zip(ends.tolist(), n.tolist())]
                columns = [keys.values, pa.array(start.as_py() + ends - n), pa.array(n), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(arrays.lists(pa.array(ids.astype(np.int64)), n))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([T.StructField("key", key_type), *(
        T.StructField(x, T.LongType()) for x in ("start", "n_tokens", "ids_crc32"))])
    if with_ids:
        schema.add("ids", T.ArrayType(T.LongType()))
    return placed.mapInArrow(documents, schema)
