"""Toxicity scores behind a noisy-channel decoder for disguised words.

Words written with look-alike characters (``1d10t``), spread out (``i d i o t``)
or stretched (``idiooot``) are restored first: each such stretch is a lattice
of the letters that its characters may stand for, and the Viterbi path under a
character trigram model is the most likely original. The text and its restored
words are then scored by the stems of words that mark toxic texts.

Stems, their weights and the character model are learned from all labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored
from tokoflow.llm.spans import split_by_ids

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "£": "l",
}
#: Lengths of the word beginnings that may become stems.
STEM_LENGTHS = range(4, 9)
#: Restored words that a worker remembers, at most.
REMEMBERED = 1 << 14

_LETTER = r"[^\W\d_]"
_WORD = re.compile(rf"{_LETTER}+")
_MARK = f"[{re.escape(''.join(LOOK_ALIKES))}]"
_BETWEEN = r"[ .\-_*,/~]"
_DISGUISED = re.compile(
    rf"(?<!\w)(?:{_LETTER}|{_MARK})(?:{_BETWEEN}{{1,2}}(?:{_LETTER}|{_MARK})){{3,}}(?!\w)"  # spread out
    rf"|{_LETTER}+{_MARK}+{_LETTER}(?:{_LETTER}|{_MARK})*"  # look-alikes among letters
    rf"|(?<!\w){_MARK}+{_LETTER}(?:{_LETTER}|{_MARK})*"  # or before them
    rf"|{_LETTER}*?({_LETTER})\1\1{_LETTER}*"  # stretched
    rf"|{_LETTER}+(?:[.\-_*]{_LETTER}+)+"  # marks between letters
)
#: What every disguise holds somewhere; only words around such a place are looked at closely.
_TRIGGER = re.compile(
    rf"{_MARK}(?={_LETTER})|({_LETTER})\1\1|(?<={_LETTER})[.\-_*](?={_LETTER})"
    rf"|(?<!\w)(?:{_LETTER}|{_MARK})(?:{_BETWEEN}{{1,2}}(?:{_LETTER}|{_MARK})){{3,}}(?!\w)"
)
_SPACE = re.compile(r"\s|\Z")
_REPEAT_COST, _LOOK_ALIKE_COST = 2.5, 0.7


def trigrams(word: str) -> Iterator[str]:
    edged = f"^^{word}$"
    return (edged[i : i + 3] for i in range(len(edged) - 2))


class Restorer:
    """Decodes disguised words with a character trigram model."""

    def __init__(self, counts: dict[str, int]):
        pairs: Counter[str] = Counter()
        for gram, count in counts.items():
            pairs[gram[:2]] += count
        self.counts, self.pairs = counts, pairs
        self.known: dict[str, str] = {}

    def _log_probability(self, before: str, letter: str) -> float:
        return math.log((self.counts.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 2.0))

    def restore(self, disguised: str) -> str:
        """The most likely word behind a lower-case stretch of characters."""
        word = self.known.get(disguised)
        if word is None:
            word = self._decode(disguised)
            if len(self.known) < REMEMBERED:
                self.known[disguised] = word
        return word

    def _decode(self, disguised: str) -> str:
        paths = {"^^": (0.0, "")}
        for character in disguised:
            letters = LOOK_ALIKES.get(character, character if character.isalpha() else "")
            if not letters:
                continue
            cost = 0.0 if character.isalpha() else _LOOK_ALIKE_COST
            further: dict[str, tuple[float, str]] = {}
            for before, (score, word) in paths.items():
                for letter in letters:
                    if before[1] == letter and further.get(before, (-math.inf,))[0] < score - _REPEAT_COST:
                        further[before] = (score - _REPEAT_COST, word)
                    reached, total = before[1] + letter, score - cost + self._log_probability(before, letter)
                    if further.get(reached, (-math.inf,))[0] < total:
                        further[reached] = (total, word + letter)
            paths = further
        return max((score + self._log_probability(before, "$"), word) for before, (score, word) in paths.items())[1]

    def restored_words(self, text: str) -> list[str]:
        """Originals of all stretches of a lower-case text that may be disguised words."""
        words, done = [], 0
        for trigger in _TRIGGER.finditer(text):
            if trigger.start() < done:
                continue
            start = trigger.start()
            while start > done and not text[start - 1].isspace():
                start -= 1
            done = _SPACE.search(text, trigger.end()).start()
            words += [self.restore(match[0]) for match in _DISGUISED.finditer(text[start:done])]
        return words


def _stem_pattern(stems: Iterable[str]) -> re.Pattern[str] | None:
    """Finds words that begin with a stem, however long its letters are held."""
    forms = ["".join(re.escape(letter) + "+" for letter in _squeezed(stem)) for stem in sorted(stems, key=len, reverse=True)]
    first = re.escape("".join(sorted({stem[0] for stem in stems})))
    return re.compile(rf"(?=[{first}])(?<!{_LETTER})(?:{'|'.join(forms)})") if forms else None


def _squeezed(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", word)


class ToxicityModel:
    """Weights of stems, a base rate for texts without any, and the decoder."""

    def __init__(self, weights: dict[str, float], base: float, counts: dict[str, int]):
        self.weights = {_squeezed(stem): weight for stem, weight in weights.items()}
        self.base, self.restorer, self.pattern = base, Restorer(counts), _stem_pattern(self.weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.base, self.restorer.counts)

    def score(self, text: str) -> float:
        """Probability that a text is toxic, taking its stems as independent causes."""
        if self.pattern is None:
            return self.base
        lowered = text.lower()
        found = {_squeezed(stem) for stem in self.pattern.findall(lowered)}
        restored = self.restorer.restored_words(lowered)
        if restored:
            found.update(map(_squeezed, self.pattern.findall(" ".join(restored))))
        clean = 1 - self.base
        for stem in found:
            clean *= 1 - self.weights.get(stem, 0.0)
        return 1 - clean


def _beginnings(word: str) -> list[str]:
    return [word[:length] for length in STEM_LENGTHS if len(word) >= length]


def _count_features(texts: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """``kind, feature, n``: the number of texts, of those with each stem, and of character trigrams.

    Only ``known`` stems are counted. Without them all are, and texts by their words too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems: Counter[str] = Counter()
            words: Counter[str] = Counter()
            rows = [("texts", "", batch.num_rows)]
            for text in batch.column("text").to_pylist():
                found = Counter(_WORD.findall(text.lower()))
                words.update(found)
                begun = set().union(*map(_beginnings, found))
                stems.update(begun if known is None else begun & known)
                if known is None:
                    rows.append(("words", " ".join(sorted(word for word in found if len(word) >= STEM_LENGTHS[0])), 1))
            grams: Counter[str] = Counter()
            for word, occurrences in words.items():
                for gram in trigrams(word):
                    grams[gram] += occurrences
            rows += [("stem", name, n) for name, n in stems.items()]
            rows += [("trigram", gram, n) for gram, n in grams.items()]
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows), kinds)], ["kind", "feature", "n"])

    return texts.select("text").mapInArrow(count, "kind string, feature string, n long").groupBy("kind", "feature").agg(F.sum("n").alias("n"))


def _choose_stems(marked: list[tuple[int, list[str]]], clean: dict[str, int]) -> dict[str, float]:
    """Stems that mark toxic texts, with the share of toxic texts among theirs.

    ``marked`` tells how many toxic texts have just these stems, and ``clean``
    how many clean ones have a stem. Stems are taken while they explain toxic
    texts that none before them does, and also if they mark a large part of all
    toxic texts by themselves.
    """
    having = defaultdict(set)
    for place, (_, stems) in enumerate(marked):
        for stem in stems:
            having[stem].add(place)

    def texts(places: set[int]) -> int:
        return sum(marked[place][0] for place in places)

    toxic = {stem: texts(places) for stem, places in having.items()}
    open_places = set(range(len(marked)))
    toxic_texts = texts(open_places)
    least = max(2, toxic_texts // 200)
    chosen: dict[str, float] = {}

    left = set(having)
    while left:
        gains = {stem: (texts(having[stem] & open_places) - 3 * clean[stem], len(stem), stem) for stem in left}
        left = {stem for stem in left if gains[stem][0] >= least}
        if not left:
            break
        best = max(left, key=gains.get)
        chosen[best] = 0.0
        open_places -= having[best]
        left.discard(best)
    for stem in sorted(having, key=lambda stem: (-len(stem), stem)):
        if toxic[stem] >= max(5, toxic_texts // 12) and clean[stem] * 20 <= toxic[stem] and not any(s.startswith(stem) or stem.startswith(s) for s in chosen):
            chosen[stem] = 0.0
    return {stem: (toxic[stem] + 0.5) / (toxic[stem] + clean[stem] + 1) for stem in chosen}


def _by_feature(counted: DataFrame, kind: str) -> dict[str, int]:
    return {row["feature"]: row["n"] for row in counted.where(F.col("kind") == kind).collect()}


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from texts ``doc_id, text`` and labels ``doc_id, toxic``.

    All labelled texts are used; equal texts count once. Without labels every
    text scores alike.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    named = documents.where("text is not null").select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("same"))
    # Labels go to the texts' digests first, so that only one text of each digest is shuffled, and none without a label.
    labelled = named.select("doc_id", "same").join(marks, "doc_id").groupBy("same").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("id"))
    labelled = stored(labelled)
    chosen, _ = split_by_ids(named.withColumnRenamed("doc_id", "id"), labelled)
    texts = stored(chosen.join(labelled, ["id", "same"]).groupBy("id", "same", "toxic").agg(F.min("text").alias("text")).select("toxic", "text"))
    # Toxic texts come first: most stems are in too few of them to matter, and needn't be counted in the clean ones.
    counted_toxic = stored(_count_features(texts.where("toxic <> 0")).where("kind <> 'stem' OR n >= 2"))
    toxic = _by_feature(counted_toxic, "texts").get("", 0)
    often = _by_feature(counted_toxic.where(F.col("n") >= toxic // 200), "stem")
    counted_clean = stored(_count_features(texts.where("toxic = 0"), frozenset(often)))
    all_texts = toxic + _by_feature(counted_clean, "texts").get("", 0)
    grams = Counter(_by_feature(counted_toxic, "trigram")) + Counter(_by_feature(counted_clean, "trigram"))
    in_clean = Counter(_by_feature(counted_clean, "stem"))
    clean = {stem: in_clean[stem] for stem, n in often.items() if in_clean[stem] * 4 <= n}
    known = frozenset(clean)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(known.intersection(set().union(*map(_beginnings, words.split(" "))))) for words in batch.column("feature").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.array(found, pa.list_(pa.string()))], ["n", "stems"])

    patterns = counted_toxic.where("kind = 'words'").select("feature", "n").mapInArrow(hits, "n long, stems array<string>").where("size(stems) > 0")
    marked = [(row[1], row[0]) for row in patterns.groupBy("stems").agg(F.sum("n")).collect()]
    weights = _choose_stems(marked, clean)
    unexplained = toxic - sum(texts for texts, stems in marked if not weights.keys().isdisjoint(stems))
    base = min(0.25, (unexplained + 0.5) / (all_texts + 1))
    return ToxicityModel(weights, base, dict(grams))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows with ``toxicity double`` added, from 0 to 1; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda text: shared.value.score(text or "")).astype("float64")

    return documents.withColumn("toxicity", score(F.col(text_column).cast("string")))


def remainder(id_column: str, parts: int):
    """Which of ``parts`` equal parts a row falls in, by the CRC-32 of its id's text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    Returns ``doc_id, held_out, score, predicted``. Labels of held-out
    documents are never read. A document without an id can't have a label and
    isn't held out.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 4) != 2)
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
