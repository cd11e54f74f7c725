"""Align the tokens of two tokenizers, and count how their ids go together.

The corpus is first grouped by its full texts, so each distinct text is
tokenised and aligned once, however often it occurs. Its pairs of overlapping
tokens count for as many documents as have the text. What was measured on a text
is then joined to the ids of these documents.

Counts of the most frequent pairs go to every task; rarer pairs join theirs. So
neither a pair nor a text that very many documents have becomes a large task.
"""

from __future__ import annotations

import hashlib
import json
import os
from base64 import b64encode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm.bpe import ByteBPE
from tokoflow.llm.columns import lookup, steps, stored

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Pairs whose counts are sent to every task, at most: 17 MB.
FREQUENT_PAIRS = 1 << 20
#: Texts that are more than one in so many documents are sent to every task too.
FREQUENT_TEXTS = 1000

_TEXT_KEY = ["key", "second_key"]


def byte_level_tokens(file: bytes) -> dict[int, bytes]:
    """Bytes of every token of a byte-level vocabulary, whose files write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    characters = {chr(byte): byte for byte in printable}
    characters |= {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*printable}))}
    description = json.loads(file)
    special = {token["id"] for token in description["added_tokens"]}
    return {i: bytes(characters[c] for c in token) for token, i in description["model"]["vocab"].items() if i not in special}


class TokenAligner:
    """Both tokenizers, and what their tokens look like as bytes."""

    def __init__(self, byte_level_file: bytes, piece_file: bytes):
        tokens = byte_level_tokens(byte_level_file)
        self.first = ByteBPE(b"\n".join(b"%s %d" % (b64encode(token), i) for i, token in tokens.items()))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces]
        self.lengths = np.zeros(max(tokens) + 1, np.int64), np.array([*map(len, self.pieces)])
        self.lengths[0][list(tokens)] = [*map(len, tokens.values())]
        # Decimal ids with what can follow them: the next token of the group, or its end.
        ids = [b"%d" % i for i in range(max(map(len, self.lengths)))]
        self.written = [id + end for end in (b",", b"|", b";") for id in ids]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of space and text under both; none where the tokens' bytes aren't these."""
        first, second = [], []
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1)):
            whole = b"".join(map(self.pieces.__getitem__, ids)) == (" " + text).encode()
            first.append(self.first.encode(" " + text) if text and whole else [])
            second.append(ids if first[-1] else [])
        return first, second

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Measures of each text, and its distinct pairs with their number of links."""
        encoded = self.encode(texts)
        counts = [np.array([*map(len, ids)], np.int64) for ids in encoded]
        ids = [np.fromiter((i for text in side for i in text), np.int64, n.sum()) for side, n in zip(encoded, counts)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        starts = [end - lengths[i] for lengths, i, end in zip(self.lengths, ids, ends)]
        text_of = [np.repeat(np.arange(len(texts)), n) for n in counts]
        closes = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]

        # Every token is linked with the tokens from the one at its start to the one at its end.
        link_from = np.searchsorted(ends[1], starts[0], "right")
        n_links = np.searchsorted(starts[1], ends[0], "left") - link_from
        a = np.repeat(np.arange(len(ids[0])), n_links)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n_links) - n_links - link_from, n_links)
        size = len(self.lengths[1])
        pairs, uses = np.unique((text_of[0][a] * len(self.lengths[0]) + ids[0][a]) * size + ids[1][b], return_counts=True)
        text_of_pair, pair = np.divmod(pairs, len(self.lengths[0]) * size)
        offsets = pa.array(np.searchsorted(text_of_pair, np.arange(len(texts) + 1)), pa.int32())

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))

        return {
            "n_a": pa.array(counts[0]),
            "n_b": pa.array(counts[1]),
            "n_groups": pa.array(np.bincount(text_of[0][closes[0]], minlength=len(texts))),
            "n_links": pa.array(np.bincount(text_of[0][a], minlength=len(texts))),
            "groups_sha256": pa.array(self._digests(ids, closes, counts), pa.string()),
            "a": lists(pair // size),
            "b": lists(pair % size),
            "uses": lists(uses),
        }

    def _digests(self, ids: list[np.ndarray], closes: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        groups = [np.cumsum(close) - close for close in closes]
        per_group = [np.bincount(group, minlength=closes[0].sum()) for group in groups]
        before = [np.cumsum(n) - n for n in per_group]
        tokens = np.zeros(sum(map(len, ids)), np.int64)
        width = len(self.written) // 3
        tokens[np.arange(len(ids[0])) + before[1][groups[0]]] = ids[0] + width * closes[0]
        tokens[np.arange(len(ids[1])) + (before[0] + per_group[0])[groups[1]]] = ids[1] + 2 * width * closes[1]
        begin = 0
        for n in (counts[0] + counts[1]).tolist():
            text = b"".join(map(self.written.__getitem__, tokens[begin : begin + n].tolist()))
            yield hashlib.sha256(text[:-1]).hexdigest() if n else ""
            begin += n


@lru_cache(maxsize=1)
def _aligner(byte_level_file: bytes, piece_file: bytes) -> TokenAligner:
    return TokenAligner(byte_level_file, piece_file)


def align_texts(texts: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """The rows with their ``text`` replaced by its measures and pairs.

    Added are ``n_a, n_b, n_groups, n_links, groups_sha256`` and the lists ``a,
    b, uses``: each distinct pair of ids with its number of links in the text.
    """
    files = []
    for path, name in ((byte_level_file, BYTE_LEVEL_FILE), (piece_file, PIECE_FILE)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    shared = texts.sparkSession.sparkContext.broadcast(files)
    others = [field for field in texts.schema.fields if field.name != "text"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for part, _, _ in steps([batch], "text"):
                measures = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(field.name) for field in others), *measures.values()], [*(field.name for field in others), *measures])

    added = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, uses array<int>"
    return texts.mapInArrow(align, ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in others), added]))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each pair, summed up within the task as far as memory allows."""
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def summed() -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate([part[0] for part in held]), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate([part[1] for part in held]), len(pairs)).astype(np.int64)

    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        documents = np.repeat(batch.column("copies").to_numpy(), a.value_lengths().to_numpy())
        held.append((a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), documents))
        if sum(len(part[0]) for part in held) > FREQUENT_PAIRS:
            held = [summed()]
            if len(held[0][0]) > FREQUENT_PAIRS // 2:
                yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["pair", "documents"])
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, summed())], ["pair", "documents"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best`` of all pairs of ids, stored.

    ``pair`` is the first id times 2**32 plus the second. ``best`` says that no
    other pair of the first id is in more documents.
    """
    counts = stored(aligned.select("copies", "a", "b").mapInArrow(_count_pairs, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("documents").alias("most"))
    return stored(counts.withColumn("a", first).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def _frequent_from(pairs: DataFrame) -> int:
    """The number of documents from which at most ``FREQUENT_PAIRS`` pairs are frequent."""
    step = F.floor(F.log2("documents") * 16)
    total = 0
    for row in pairs.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("documents").alias("least")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > FREQUENT_PAIRS:
            return least
        least = row["least"]
    return 0


def score_pairs(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, second_key, n_best, count_sum`` of every aligned text."""
    least = _frequent_from(pairs)
    frequent = pairs.where(F.col("documents") >= least).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([frequent[name].to_numpy() for name in frequent.column_names])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = shared.value
        for batch in batches:
            a, b, uses = (batch.column(name) for name in ("a", "b", "uses"))
            text = np.repeat(np.arange(batch.num_rows), a.value_lengths().to_numpy())
            pair = a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()
            uses = uses.flatten().to_numpy()
            place, found = lookup(known, pair)
            text_found, rare = text[found], ~found
            sums = [np.bincount(text_found, (values[place[found]] * uses[found]), batch.num_rows).astype(np.int64) for values in (best, documents)]
            # One row for each text, and one for each of its rare pairs.
            rows = np.concatenate((np.arange(batch.num_rows), text[rare]))
            nothing = np.zeros(rare.sum(), np.int64)
            keys = [batch.column(name).to_numpy() for name in _TEXT_KEY]
            columns = [
                *(key[rows] for key in keys),
                np.concatenate((keys[0] | np.int64(-1 << 63), pair[rare])),  # negative: not a pair
                np.concatenate((np.zeros(batch.num_rows, np.int64), uses[rare])),
                *(np.concatenate((part, nothing)) for part in sums),
            ]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [*_TEXT_KEY, "pair", "uses", "n_best", "count_sum"])

    scored = aligned.select(*_TEXT_KEY, "a", "b", "uses").mapInArrow(score, "key long, second_key long, pair long, uses long, n_best long, count_sum long")
    rare = pairs.where(F.col("documents") < least)
    uses = F.when(F.col("documents").isNotNull(), F.col("uses")).otherwise(0)
    return (
        scored.join(rare, "pair", "left")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sum(F.col("n_best") + F.when(F.col("best"), uses).otherwise(0)).alias("n_best"),
            F.sum(F.col("count_sum") + uses * F.coalesce("documents", F.lit(0))).alias("count_sum"),
        )
    )


def alignment_measures(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", byte_level_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary fit together in each document.

    Both encode a space and the text; what looks like a special token is plain
    text. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. Groups end where tokens of both end; links are pairs of
    tokens that overlap. A pair of ids counts the documents that have it;
    ``count_sum`` adds these counts over the links, and ``n_best`` is the number
    of links whose count no other pair of the same byte-level id exceeds.

    Null and empty texts, and those that either vocabulary can't give back
    unchanged, have no tokens: zeros and an empty digest. Every row gives one
    row and counts as a document, repeated rows and null ids too; other columns
    are ignored.
    """
    text = F.col("text")
    keys = {"key": F.xxhash64(text), "second_key": F.xxhash64(F.lit("second"), text)}
    filled = documents.select(F.col(id_column).alias("doc_id"), F.nullif(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = filled.where(text.isNotNull()).groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(align_texts(texts.withColumns(keys), byte_level_file, piece_file))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    measures = stored(aligned.select(*_TEXT_KEY, "copies", *(name for name in names if name in aligned.columns)).join(score_pairs(aligned, count_pairs(aligned)), _TEXT_KEY))
    keyed = filled.select("doc_id", *(F.when(text.isNotNull(), key).alias(name) for name, key in keys.items()))
    return _of_documents(keyed, measures, names)


def _of_documents(keyed: DataFrame, measures: DataFrame, names: list[str]) -> DataFrame:
    """Each document with its text's measures. Few texts have very many copies; theirs go to every task."""
    n_documents = measures.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    of_text = F.struct(*names)
    frequent = measures.where(F.col("copies") * FREQUENT_TEXTS > n_documents).where("copies > 1")
    frequent = frequent.select(*_TEXT_KEY, of_text.alias("frequent"))
    others = measures.select(F.col("key").alias("other_key"), F.col("second_key").alias("other_second_key"), of_text.alias("other"))
    joined = (
        keyed.join(F.broadcast(frequent), _TEXT_KEY, "left")
        # Documents that have their measures, or no text, find no partner, each at a place of its own.
        .withColumn("second_key", F.when(F.col("frequent").isNull(), F.col("second_key")))
        .withColumn("key", F.when(F.col("second_key").isNull(), F.xxhash64("doc_id")).otherwise(F.col("key")))
        .join(others, (F.col("key") == F.col("other_key")) & (F.col("second_key") == F.col("other_second_key")), "left")
        .withColumn("found", F.coalesce("frequent", "other"))
    )
    return joined.select("doc_id", *(F.coalesce(F.col(f"found.{name}"), F.lit("") if name == "groups_sha256" else F.lit(0)).alias(name) for name in names))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two vocabularies in ``TOKENIZER_DIR`` fit together in every document."""
    return alignment_measures(spark.read.parquet(f"{folder}/documents.parquet"))
