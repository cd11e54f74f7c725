"""Language-model scores from a subword lattice.

A text is a row of words and one end. The pieces of an existing vocabulary
have unigram scores; every way to cut a word into pieces weighs in with the
product of their scores. A forward recursion over the word's positions adds
them all up, so a text's score is its marginal probability, whatever its
segmentation. The scores start from the pieces' ranks in the vocabulary and
are fitted to the distinct words of the whole training corpus by expectation
maximisation.

A word seen in training is one more arc of its lattice, from its start to its
end, weighted by its count. Each count is discounted by a constant, and what
that frees is the share of the cuts into pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm import columns
from tokoflow.llm.columns import STEP_BYTES, lookup, signed, steps, stored, with_all_ids

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Pieces up to this length are looked up for all words at once, the few longer ones where they occur.
SHORT_PIECE = 12
#: Most frequent words whose counts every task holds; the others' are joined.
COMMON_WORDS = 1 << 17
SMOOTHING = 0.1
#: Taken off every word's count for the lattice's pieces.
DISCOUNT = 0.5


class Lattice:
    """Pieces with log scores, over words that each begin with a space."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.pieces, self.scores = pieces, scores
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces])
        keys = columns.span_hashes(columns.byte_sums(data), ends - np.array([len(piece) for piece in pieces]), ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.long_lengths = sorted({len(piece) for piece in pieces if len(piece) > SHORT_PIECE})
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys >> np.uint64(42)] = True

    def __reduce__(self):
        return Lattice, (self.pieces, self.scores)

    def _find(self, sums: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of the positions where a piece of this length starts, and the pieces."""
        keys = columns.span_hashes(sums, inside, inside + length)
        likely = self.maybe[keys >> np.uint64(42)]
        inside, keys = inside[likely], keys[likely]
        places, known = lookup(self.keys, keys)
        return inside[known], self.order[places[known]]

    def _arcs(self, data: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Per short length, the piece that starts at each position, or -1; and ``position, length, piece`` of long ones."""
        sums, inside, short, long = columns.byte_sums(data), np.arange(len(data)), [], [np.zeros((3, 0), np.int64)]
        for length in range(1, SHORT_PIECE + 1):
            inside = inside[inside + length <= ends[inside]]
            at, pieces = self._find(sums, inside, length)
            found = np.full(len(data), -1, np.int32)
            found[at] = pieces
            short.append(found)
        for length in self.long_lengths:
            inside = inside[inside + length <= ends[inside]]
            at, pieces = self._find(sums, inside, length)
            long.append(np.stack((at, np.full(len(at), length), pieces)))
        return short, np.concatenate(long, axis=1)

    def marginals(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray | None = None):
        """Natural log probability of every word ``data[start : start + length]``.

        With ``weights`` per word, also the expected uses of every piece. Words
        follow each other in ``data``. Sums are kept relative to exp(scale) of
        the word, so words of any length stay in range.
        """
        if not len(starts):
            return np.zeros(0), None if weights is None else np.zeros(len(self.pieces))
        order = np.argsort(-lengths, kind="stable")
        rank = np.argsort(order)
        short, (position, size, long) = self._arcs(data, np.repeat(starts + lengths, lengths))
        word = np.searchsorted(starts, position, "right") - 1
        begin, word = position - starts[word], rank[word]
        starts, lengths = starts[order], lengths[order]
        chances = np.append(np.exp(self.scores), 0.0)
        longest = int(lengths[0])
        active = np.searchsorted(-lengths, -np.arange(longest + 1), "right")
        row = np.cumsum(active) - active  # where the words' sums at a position are held

        def rescale(ring: np.ndarray, scale: np.ndarray, n: int) -> None:
            top = ring[:, :n].max(axis=0)
            top[top == 0] = 1.0
            ring[:, :n] /= top
            scale[:n] += np.log(top)

        def by_place(places: np.ndarray) -> tuple[np.ndarray, list[int]]:
            """Long pieces in the order of ``places``, and where those of each place begin."""
            by = np.argsort(places, kind="stable")
            return by, np.searchsorted(places[by], np.arange(longest + 2)).tolist()

        sums, scales = np.ones(active.sum()), np.zeros(active.sum())
        ring, scale, totals = np.zeros((SHORT_PIECE, len(starts))), np.zeros(len(starts)), np.zeros(len(starts))
        ring[0] = 1.0
        ending, first = by_place(begin + size)
        for at in range(1, longest + 1):
            n = active[at]
            new = np.zeros(n)
            for length in range(1, min(at, SHORT_PIECE) + 1):
                new += ring[(at - length) % SHORT_PIECE, :n] * chances[short[length - 1][starts[:n] + at - length]]
            if first[at] < first[at + 1]:
                arcs = ending[first[at] : first[at + 1]]
                of, held = word[arcs], row[begin[arcs]] + word[arcs]
                np.add.at(new, of, sums[held] * np.exp(scales[held] - scale[of] + self.scores[long[arcs]]))
            ring[at % SHORT_PIECE, :n] = new
            sums[row[at] : row[at] + n], scales[row[at] : row[at] + n] = new, scale[:n]
            done = slice(active[at + 1] if at < longest else 0, n)
            with np.errstate(divide="ignore"):
                totals[done] = np.log(new[done]) + scale[done]
            if at % 8 == 0:
                rescale(ring, scale, n)
        if weights is None:
            return totals[rank], None

        expected = np.zeros(len(chances))
        possible = np.isfinite(totals)
        weights, total = np.where(possible, weights[order], 0.0), np.where(possible, totals, 0.0)
        after, after_scales = np.ones(active.sum()), np.zeros(active.sum())
        ring, scale = np.zeros((SHORT_PIECE, len(starts))), np.zeros(len(starts))
        beginning, first = by_place(begin)
        for at in range(longest, -1, -1):
            n = active[at]
            here = slice(row[at], row[at] + n)
            new = (lengths[:n] == at).astype(float)
            share = weights[:n] * sums[here] * np.exp(scales[here] + scale[:n] - total[:n])
            for length in range(1, min(longest - at, SHORT_PIECE) + 1):
                m = active[at + length]
                piece = short[length - 1][starts[:m] + at]
                flow = ring[(at + length) % SHORT_PIECE, :m] * chances[piece]
                new[:m] += flow
                np.add.at(expected, piece, share[:m] * flow)
            if first[at] < first[at + 1]:
                arcs = beginning[first[at] : first[at + 1]]
                of, held = word[arcs], row[begin[arcs] + size[arcs]] + word[arcs]
                flow = after[held] * np.exp(after_scales[held] - scale[of] + self.scores[long[arcs]])
                np.add.at(new, of, flow)
                np.add.at(expected, long[arcs], share[of] * flow)
            ring[at % SHORT_PIECE, :n] = new
            after[here], after_scales[here] = new, scale[:n]
            if at % 8 == 0:
                rescale(ring, scale, n)
        return totals[rank], expected[:-1]


def spaced(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with a space before each, as one buffer with starts and lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b" " + b" ".join(words) if words else b"", np.uint8)
    return data, np.cumsum(lengths) - lengths, lengths


def _word_rows(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
    """Lower-cased bytes, word spans and hashes, and each text's range of words."""
    lowered = columns.lower_ascii(data)
    starts, ends, ranges = columns.words(lowered, offsets)
    return lowered, starts, ends, columns.span_hashes(columns.byte_sums(lowered), starts, ends), ranges


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a partition; the empty word stands for the ends."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged():
        keys, words, counts = (np.concatenate(parts) for parts in zip(*held))
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return keys, words[first], np.bincount(place, counts).astype(np.int64)

    def emit(keys, words, counts):
        return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(words, pa.binary()), pa.array(counts)], ["key", "word", "n"])

    texts = 0
    for batch, data, offsets in steps(batches):
        lowered, starts, ends, keys, _ = _word_rows(batch, data, offsets)
        texts += batch.num_rows
        if len(keys):
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            raw = lowered.tobytes()
            words = np.empty(len(first), object)
            words[:] = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            held.append((keys, words, counts))
        if sum(len(part[0]) for part in held) > 1_000_000:
            held = [merged()]
            if len(held[0][0]) > 500_000:
                yield emit(*held.pop())
    if held:
        yield emit(*merged())
    if texts:
        yield emit(END_KEY, np.array([b""], object), np.array([texts]))


END_KEY = columns.span_hashes(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64))


def count_words(texts: DataFrame) -> DataFrame:
    """``key, word, n`` of all words of ``id, data``, stored; ends count as an empty word."""
    counted = texts.mapInArrow(_count_words, "key long, word binary, n long")
    return stored(counted.groupBy("key", "word").agg(F.sum("n").alias("n")))


def fit_lattice(words: DataFrame, vocabulary_file: str, rounds: int = 2) -> Lattice:
    """Fit the scores of a vocabulary's pieces to the distinct words of a corpus.

    The end of a word is a piece that follows none, so what begins with a space
    begins a word, and a cut never spans two.
    """
    with open(vocabulary_file, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    scores = -np.log(np.arange(len(pieces)) + 100.0)
    lattice = Lattice(pieces, scores - np.log(np.exp(scores).sum()))
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.pieces))
            for batch in batches:
                names = [name for name in batch.column("word").to_pylist() if name]
                parts = np.cumsum([len(name) for name in names], dtype=np.int64) // STEP_BYTES
                for part in np.split(np.arange(len(names)), np.flatnonzero(np.diff(parts)) + 1):
                    total += shared.value.marginals(*spaced([names[i] for i in part]), weights=np.ones(len(part)))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        uses = np.full(len(pieces), SMOOTHING)
        for row in words.select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
            uses[row[0]] += row[1]
        lattice = Lattice(pieces, np.log(uses) - np.log(uses.sum()))
    return lattice


def score_texts(
    documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", vocabulary_file: str | None = None
) -> DataFrame:
    """Log10 probability of every text under the lattice, and under word counts.

    The models learn from all texts for which ``held_out`` is false. A-Z are
    lower-cased; tokens are words (runs of anything but space and characters
    9-13) and one end. Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``; ``n_known`` counts tokens seen in
    training and ``base_score`` adds ``log10((c + 0.1) / (N + 0.1 (V + 1)))``
    for each token. Null counts as the empty text, which has just its end.
    Ids must be unique or null; other columns are ignored; no rows give no rows.

    Counts of the most frequent words go to every task; other words join theirs.
    """
    spark = documents.sparkSession
    held = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    texts, own_id = with_all_ids(held.select("id", "held", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")))
    counts = count_words(texts.where(~F.col("held")).select("id", "data"))
    lattice = fit_lattice(counts, vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    train_tokens, distinct, ends = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == b"", F.col("n")))).first()
    train_tokens, distinct, ends = train_tokens or 0, distinct or 0, ends or 0
    denominator = np.log10(train_tokens + SMOOTHING * (distinct + 1))
    pieces = spark.sparkContext.broadcast(lattice)

    def by_pieces_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pieces.value.marginals(*spaced(batch.column("word").to_pylist()))[0]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(found)], ["key", "n", "marginal"])

    frequent = counts.where(F.col("word") != b"").orderBy(F.desc("n"), "key").limit(COMMON_WORDS)
    common = frequent.mapInArrow(by_pieces_alone, "key long, n long, marginal double").toArrow()
    common_keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(common_keys)
    common_keys, common_counts = common_keys[order], common["n"].to_numpy()[order].astype(float)
    common_scores = np.log10(common_counts - DISCOUNT + DISCOUNT * distinct * np.exp(common["marginal"].to_numpy()[order]))
    shared = spark.sparkContext.broadcast((lattice, common_keys, np.log10(common_counts + SMOOTHING), common_scores))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, keys, logs, scores = shared.value
        for batch, data, offsets in steps(batches):
            lowered, starts, ends_, words, ranges = _word_rows(batch, data, offsets)
            ids, in_training = batch.column("id").to_numpy(), ~batch.column("held").to_numpy(zero_copy_only=False)
            n = np.diff(ranges)
            text_of = np.repeat(np.arange(len(ids)), n)
            places, known = lookup(keys, words)
            base, marginal = (np.where(known, values[places] if len(values) else 0.0, 0.0) for values in (logs, scores))
            # Rare words: one row for each text that has one.
            rare = np.flatnonzero(~known)
            _, first, place = np.unique(words[rare], return_index=True, return_inverse=True)
            raw = lowered.tobytes()
            spans = rare[first]
            found = [raw[a:b] for a, b in zip(starts[spans].tolist(), ends_[spans].tolist())]
            by_pieces = lattice.marginals(*spaced(found))[0] / np.log(10) if found else np.zeros(0)
            pairs, uses = np.unique(np.stack((text_of[rare], place), axis=1), axis=0, return_counts=True) if len(rare) else (np.zeros((0, 2), int), np.zeros(0, int))

            def sums(values: np.ndarray, of: np.ndarray) -> np.ndarray:
                return np.bincount(of, values, len(ids))

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((ids, ids[pairs[:, 0]]))),
                    pa.array(~np.concatenate((in_training, in_training[pairs[:, 0]]))),
                    pa.array(signed(np.concatenate((columns.mix(ids.view(np.uint64)), words[spans][pairs[:, 1]] if len(rare) else np.zeros(0, np.uint64))))),
                    pa.array(np.concatenate((np.zeros(len(ids), np.int64), uses))),
                    pa.array(np.concatenate((n + 1, np.zeros(len(uses), np.int64)))),
                    pa.array(np.concatenate((sums(known.astype(float), text_of), np.zeros(len(uses)))).astype(np.int64)),
                    pa.array(np.concatenate((sums(base, text_of), np.zeros(len(uses))))),
                    pa.array(np.concatenate((sums(marginal, text_of), by_pieces[pairs[:, 1]]))),
                ],
                ["id", "held", "key", "uses", "n_tokens", "n_known", "base", "marginal"],
            )

    scored = texts.mapInArrow(score, "id long, held boolean, key long, uses long, n_tokens long, n_known long, base double, marginal double")
    counted = counts.select(F.col("key").alias("_key"), F.col("n").alias("count"))
    joined = scored.join(counted, (F.col("key") == F.col("_key")) & (F.col("uses") > 0), "left")
    count = F.coalesce("count", F.lit(0))
    # Log10 of the summed arcs of a rare word, times the corpus size.
    by_pieces = float(np.log10(DISCOUNT * max(distinct, 1))) + F.col("marginal")
    arcs = F.when(count > 0, F.log10(count - DISCOUNT + F.pow(F.lit(10.0), by_pieces))).otherwise(by_pieces)
    marginal = F.when(F.col("uses") > 0, F.col("uses") * arcs).otherwise(F.col("marginal"))
    news = F.when(F.col("uses") > 0, F.col("uses") * F.log10(count + SMOOTHING)).otherwise(0.0)
    new_known = F.when(count > 0, F.col("uses")).otherwise(0)
    totals = (
        joined.groupBy("id", "held")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + new_known).alias("n_known"),
            F.sum(F.col("base") + news).alias("base"),
            F.sum(marginal).alias("marginal"),
        )
    )
    end_base, end_score = float(np.log10(ends + SMOOTHING)), float(np.log10(max(ends, 1)))
    return totals.select(
        own_id(F.col("id")).alias("doc_id"),
        F.col("held").alias("held_out"),
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base - F.col("n_tokens") * float(denominator)).alias("base_score"),
        (F.col("marginal") + end_score - F.col("n_tokens") * float(np.log10(max(train_tokens, 1)))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
