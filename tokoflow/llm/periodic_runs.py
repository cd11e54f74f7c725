"""Find passages that repeat themselves with a period: maximal runs of words.

As words are appended to a text, its blocks of 1, 2, 4, ... words complete one
after the other. A completed block becomes a catcher: every later word is the
end of a suffix as long as the block, and where such a suffix equals the block
at a distance within the catcher's reach, a square of that period may pass over
both. The match is then carried on in both directions. Matches that follow each
other belong to one square, and squares of one period that touch merge into one
run. A block of ``m`` words catches periods from ``2m - 1`` to ``4m - 2``, so
each square holds a block that catches it.

Most words of most texts are in no run. So only stretches of words that come
again in their text, several in a row, are searched at all.

Within a task this is done for all appended words of some texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoflow.llm.columns import prefix_sums, span_hashes, steps, text_bytes

#: Words that a run has at least.
SHORTEST = 12

#: Suffixes that are compared with their catchers in one step, about.
MATCHED_AT_ONCE = 1 << 19

_PRIME = np.uint64((1 << 31) - 1)
_BASES = np.array([1_103_515_245, 742_938_285], np.uint64)


class SpanNames:
    """Equal names for equal spans of a sequence: two hashes modulo a prime, 62 bits."""

    def __init__(self, codes: np.ndarray):
        self.powers = np.ones((2, len(codes) + 1), np.uint64)
        self.sums = np.zeros((2, len(codes) + 1), np.uint64)
        for powers, sums, base in zip(self.powers, self.sums, _BASES):
            done, factor = 1, base
            while done < len(powers):  # doubled in each step
                part = powers[done : 2 * done]
                part[:] = powers[: len(part)] * factor % _PRIME
                done, factor = done + len(part), factor * factor % _PRIME
            np.cumsum(codes.astype(np.uint64) * powers[:-1] % _PRIME, out=sums[1:])
            sums %= _PRIME

    def _sum(self, which: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.sums[which][ends] + _PRIME - self.sums[which][starts]

    def of_length(self, length: int) -> np.ndarray:
        """The name of the span of ``length`` from every position."""
        last = len(self.powers[0]) - length
        parts = [(sums[length:] + _PRIME - sums[:last]) % _PRIME * powers[last - 1 :: -1][:last] % _PRIME for sums, powers in zip(self.sums, self.powers)]
        return parts[0] << np.uint64(31) | parts[1]

    def equal(self, starts: np.ndarray, distances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the spans equal those ``distances`` further on."""
        same = np.ones(len(starts), bool)
        for which in (0, 1):
            here = self._sum(which, starts, starts + lengths) % _PRIME * self.powers[which][distances] % _PRIME
            same &= here == self._sum(which, starts + distances, starts + distances + lengths) % _PRIME
        return same


def _caught(names: SpanNames, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where suffixes equal a block; of matches in a series only the first."""
    lengths = np.diff(offsets)
    text_ends = np.repeat(offsets[1:], lengths)
    places, periods, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
    while 4 * size - 2 <= lengths.max(initial=0):
        long_enough = np.repeat(lengths >= 4 * size - 2, lengths)
        blocks = np.flatnonzero(long_enough[::size]) * size
        blocks = blocks[blocks + size <= text_ends[blocks]]
        suffixes = names.of_length(size)
        padded = np.concatenate((suffixes, np.zeros(4 * size, np.uint64)))
        within_reach = np.lib.stride_tricks.sliding_window_view(padded, 2 * size)
        matches = []
        for part in np.array_split(blocks, len(blocks) * size // MATCHED_AT_ONCE + 1):
            block, distance = np.nonzero(within_reach[part + 2 * size - 1] == suffixes[part][:, None])
            place, period = part[block], distance + 2 * size - 1
            inside = place + period + size <= text_ends[place]
            matches.append(period[inside] * len(text_ends) + place[inside])
        matches = np.sort(np.concatenate(matches))
        first = matches[~np.isin(matches - size, matches, assume_unique=True)]
        places.append(first % len(text_ends))
        periods.append(first // len(text_ends))
        size *= 2
    return np.concatenate(places), np.concatenate(periods)


def _reach(same: Callable[[np.ndarray], np.ndarray], most: np.ndarray) -> np.ndarray:
    """The largest length up to ``most`` for which ``same`` holds, by halving."""
    low, high = np.zeros(len(most), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = same(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low


def _repeated_stretches(codes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places covered by spans of ``length`` that occur again in their text, and the offsets of their unbroken stretches."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    begins = np.arange(len(codes) - length + 1)
    begins = begins[text[begins] == text[begins + length - 1]]
    spans = span_hashes(prefix_sums(codes.astype(np.uint64)), begins, begins + length) + text[begins]
    numbers = pa.array(spans).dictionary_encode().indices.to_numpy()
    again = begins[np.bincount(numbers)[numbers] > 1]
    change = np.zeros(len(codes) + 1, np.int64)
    change[again] += 1
    change[again + length] -= 1
    places = np.flatnonzero(np.cumsum(change))
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) > 0)) + 1
    return places, np.concatenate(([0], breaks, [len(places)]))


def find_runs(codes: np.ndarray, offsets: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs in the texts ``offsets[i]..offsets[i + 1]``.

    A run has at least two periods and ``shortest`` codes, and neither
    neighbour continues it. Runs are in order of start, then period.
    """
    # A run without its last period comes again one period later, and is at least half as long as the shortest run.
    # So spans of half that length that come again cover every run, and what they don't cover is left out.
    kept, offsets = _repeated_stretches(codes, offsets, (shortest + 1) // 2)
    names = SpanNames(codes[kept])
    places, periods = _caught(names, offsets)
    text = np.searchsorted(offsets, places, "right") - 1
    after = _reach(lambda length: names.equal(places, periods, length), offsets[text + 1] - places - periods)
    before = _reach(lambda length: names.equal(places - length, periods, length), places - offsets[text])
    starts, ends = places - before, places + periods + after
    long_enough = ends - starts >= np.maximum(shortest, 2 * periods)
    # One passage is caught again at multiples of its period; the smallest comes first.
    found = np.unique(np.stack((starts, ends, periods))[:, long_enough], axis=1)
    starts, ends, periods = found[:, np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0))[: found.shape[1]]]
    order = np.lexsort((periods, starts))
    return kept[starts[order]], kept[ends[order] - 1] + 1, periods[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in steps(batches):
        # Split at characters 9-13 and spaces. A text without words counts as one empty word, which no run has.
        texts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch.column("data").cast(pa.string(), safe=False)))
        words, offsets = texts.flatten(), np.append(0, np.cumsum(texts.value_lengths()))
        starts, ends, periods = find_runs(words.dictionary_encode().indices.to_numpy(), offsets)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, ends, -1)
        left = np.cumsum(change[:-1]) == 0
        left_before = np.append(0, np.cumsum(left))
        collapsed = pa.ListArray.from_arrays(pa.array(left_before[offsets], pa.int32()), words.filter(pa.array(left)))
        begins = offsets[np.searchsorted(offsets, starts, "right") - 1]
        runs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in (starts - begins, ends - starts, periods)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), runs), pc.binary_join(collapsed, " ")],
            ["doc_id", "runs", "collapsed"],
        )


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: each text's runs, and its words with every run cut to its first period.

    Words are runs of anything but space and characters 9-13, numbered from 0.
    ``runs`` holds ``start, length, period`` by start, then period. A word goes
    if any run has it after that run's first period; the others are joined by
    one space. Null and empty texts have no runs and collapse to the empty text.
    Every row gives one row, repeated rows and null ids too; other columns are
    ignored. Nothing is shuffled.
    """
    return text_bytes(documents, id_column, text_column).mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def describe_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period;
    without a run, its columns are null.
    """
    found = collapse_runs(documents, id_column, text_column)
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("n"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.n")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.n) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
