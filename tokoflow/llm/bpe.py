"""Byte-level BPE encoding and decoding with a given rank file.

Long texts are pre-tokenised in overlapping chunks, each from its own start.
Where a boundary of one chunk is also a boundary of the next, both split the
text alike from there on, so the text is cut there and the pieces are encoded
one by one. Decoding concatenates the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts whose token ids are handed on together.
ROWS_AT_ONCE = 64


class ByteBPE:
    """Encoder and decoder for the token ranks in ``rank_lines``."""

    def __init__(self, rank_lines: bytes, pattern: str = PATTERN, chunk_chars: int = 1 << 16, overlap: int = 1 << 10):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: b"%d" % rank for rank in ranks.values()}
        self.chunk_chars, self.overlap = chunk_chars, overlap

    def _boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Ends of the pre-tokens from ``start`` that the cut at ``end`` can't have changed."""
        ends = [start + match.end() for match in self.pattern.finditer(text[start:end])]
        return ends if end >= len(text) else ends[:-1]

    def pieces(self, text: str) -> Iterator[str]:
        """Cut a text where two chunks' boundaries meet; encoding the pieces encodes the text."""
        if len(text) <= self.chunk_chars:
            yield text
            return
        done, start = 0, 0
        ends = self._boundaries(text, 0, self.chunk_chars + self.overlap)
        while (next_start := start + self.chunk_chars) < len(text):
            stop = next_start + self.chunk_chars + self.overlap
            next_ends = self._boundaries(text, next_start, stop)
            both = set(next_ends)
            # After white space a cut could change how that white space is split.
            meet = next((e for e in ends if e > next_start and e in both and not text[e - 1].isspace()), None)
            if meet is None:  # no common boundary in the overlap: go on from the last sure one
                ends = self._boundaries(text, done, stop)
            else:
                yield text[done:meet]
                done, ends = meet, [e for e in next_ends if e > meet]
            start = next_start
        yield text[done:]

    def encode(self, text: str) -> list[int]:
        return [token for piece in self.pieces(text) for token in self.encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> ByteBPE:
    return ByteBPE(rank_lines)


def _rank_lines(spark: SparkSession, rank_file: str | None):
    """The rank file's few hundred kilobytes, sent to every executor."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """The rows with ``token_ids array<int>`` in place of their text.

    A null or empty text has no tokens. A column named ``token_ids`` is
    replaced. ``rank_file`` defaults to the 50k vocabulary in the folder that
    ``TOKENIZER_DIR`` names. Few texts' ids are held at a time.
    """
    lines = _rank_lines(documents.sparkSession, rank_file)
    others = [column for column in documents.columns if column not in (text_column, "token_ids")]
    texts = documents.select(*others, F.col(text_column).cast("string").alias("token_ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [np.array(codec.encode(text.as_py() or ""), np.int32) for text in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.list_(pa.int32()))], part.schema.names)

    return texts.mapInArrow(encode, StructType([*texts.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType()))]))


def decode_ids(rows: DataFrame, ids_column: str = "token_ids", rank_file: str | None = None) -> DataFrame:
    """The rows with ``decoded binary`` added: the raw bytes of the tokens."""
    lines = _rank_lines(rows.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def decode(ids):
        return ids.map(lambda tokens: _codec(lines.value).decode(list(tokens) if tokens is not None else []))

    return rows.withColumn("decoded", decode(F.col(ids_column)))


def round_trip(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rank_file: str | None = None) -> DataFrame:
    """Encode every text and decode it again, as digests.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the digest of
    the decimal ids joined by one space, and that of the decoded bytes. Null
    counts as the empty text; every row gives one row; other columns are
    ignored. Nothing is shuffled and the token ids never leave their task.
    """
    lines = _rank_lines(documents.sparkSession, rank_file)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value)
        for batch in batches:
            counts, ids_digests, decoded = [], [], []
            for text in batch.column("text"):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(b" ".join(map(codec.decimals.__getitem__, ids))).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"))
