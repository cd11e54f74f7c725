"""Document fingerprints: a homomorphic multiset hash over paragraphs.

Every paragraph has a wide vector of numbers hashed from it, and a text's
fingerprint is the sum of its paragraphs' vectors modulo powers of two. The
order of paragraphs doesn't matter, and inserting or deleting a paragraph is
an addition or a subtraction.

The first numbers hash whole paragraphs and carry equality. The others pack
counters: a paragraph's pairs of neighbouring words are hashed to random bits,
and each counter adds up how often its bit was set. Texts that share much of
their wording have counters that lean the same way, so the counters'
correlation estimates how alike two texts are. All of it is built-in
expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoflow.llm.columns import stored

#: Bits of the numbers that carry equality; their sums can't overflow a long.
EXACT_BITS = 62
#: Three counters share a long, 20 bits each.
FIELDS = (0, 20, 40)
FIELD_BITS = 20
#: Characters of a text that are counted together: fewer word pairs than a counter can hold.
PART_CHARS = 1 << 20
SPACE = r"[\x20\x09-\x0D]+"


def paragraph_sums(text: Column) -> list[Column]:
    """Two sums of paragraph hashes modulo 2**62."""
    mask = F.lit((1 << EXACT_BITS) - 1)
    return [
        F.aggregate(
            F.split(text, "\n"),
            F.lit(0).cast("long"),
            lambda total, paragraph: (total + F.xxhash64(F.lit(seed), paragraph).bitwiseAND(mask)).bitwiseAND(mask),
        )
        for seed in (1, 2)
    ]


def _packed_counters(*hashes: Column) -> list[Column]:
    """For each group of word pairs, sums that each pack the counts of three bits of a hash."""
    fields = F.lit(sum(1 << at for at in FIELDS))
    return [F.sum(F.shiftrightunsigned(value, bit).bitwiseAND(fields)) for value in hashes for bit in range(FIELD_BITS)]


def _divided(packed: Column, fields: tuple[int, ...]) -> Column:
    """Every counter in ``packed`` divided by the number of parts, to the nearest whole number."""
    low, parts = F.lit((1 << FIELD_BITS) - 1), F.col("parts")
    shares = [F.shiftleft(F.round(F.shiftrightunsigned(packed, at).bitwiseAND(low) / parts).cast("long"), at) for at in fields]
    return F.when(parts == 1, packed).otherwise(sum(shares[1:], shares[0]))


def _leanings(counters: Column, pairs: Column) -> Column:
    """Every counter as bits set less bits not set."""
    low = F.lit((1 << FIELD_BITS) - 1)
    return F.flatten(
        F.transform(
            counters,
            lambda packed: F.array(*[(2 * F.shiftrightunsigned(packed, at).bitwiseAND(low) - pairs).cast("double") for at in FIELDS]),
        )
    )


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; exactly 1 for equal ones.

    ``a`` and ``b`` are structs ``exact, counters, pairs``. For different texts
    it estimates the cosine of their word-pair counts, give or take 0.1.
    """

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, value: total + value)

    x, y = _leanings(a["counters"], a["pairs"]), _leanings(b["counters"], b["pairs"])
    length = F.sqrt(product(x, x) * product(y, y))
    cosine = F.when(length > 0, product(x, y) / length).otherwise(0.0)
    return F.when(a["exact"] == b["exact"], 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_hex(fingerprint: Column) -> Column:
    numbers = F.concat(fingerprint["exact"], F.array(fingerprint["pairs"]), fingerprint["counters"])
    return F.lower(F.array_join(F.transform(numbers, lambda number: F.lpad(F.hex(number), 16, "0")), ""))


def fingerprints(texts: DataFrame, keys: list[str], text_columns: list[str]) -> DataFrame:
    """``keys`` and, for each text column, a struct ``exact, counters, pairs``.

    ``keys`` must name each row, and not be called like a column made here
    (``which, at, place, pair, part, parts``). A null text counts as the empty text, and a
    pair may be a word and an edge of its paragraph. Long texts are counted in
    parts, whose counters are divided by their number before they are added, so
    that they stay within their bits and lean as before.
    """
    one_text = F.array(*[F.struct(F.lit(i).alias("which"), F.coalesce(F.col(column), F.lit("")).alias("text")) for i, column in enumerate(text_columns)])
    single = texts.select(*keys, F.explode(one_text).alias("one")).select(
        *keys, "one.which", "one.text", *[total.alias(f"exact{i}") for i, total in enumerate(paragraph_sums(F.col("one.text")))]
    )
    own = [*keys, "which", "exact0", "exact1"]
    parts = 1 + F.floor(F.length("text") / PART_CHARS).cast("int")
    paragraphs = single.select(*own, parts.alias("parts"), F.posexplode(F.split("text", "\n")).alias("at", "paragraph"))
    words = F.split("paragraph", SPACE)
    pairs = F.zip_with(F.concat(F.array(F.lit("")), words), words, lambda a, b: F.xxhash64(a, b))
    hashed = paragraphs.select(*own, "parts", "at", F.posexplode(pairs).alias("place", "pair"))
    sums = [total.alias(f"sum{i}") for i, total in enumerate(_packed_counters(F.col("pair"), F.xxhash64(F.lit(3), "pair")))]
    summed = hashed.groupBy(*own, "parts", F.pmod(F.col("at") + F.col("place"), F.col("parts")).alias("part")).agg(*sums, F.count("*").alias("pairs"))
    columns = [f"sum{i}" for i in range(len(sums))]
    summed = summed.select(*own, *[_divided(F.col(name), FIELDS).alias(name) for name in columns], _divided(F.col("pairs"), (0,)).alias("pairs"))

    totals = []
    for i, column in enumerate(text_columns):
        totals += [F.max(F.when(F.col("which") == i, F.col(name))).alias(f"{column}_{name}") for name in ("exact0", "exact1")]
        totals += [F.coalesce(F.try_sum(F.when(F.col("which") == i, F.col(name))), F.lit(0)).alias(f"{column}_{name}") for name in [*columns, "pairs"]]
    return (
        summed.groupBy(*keys)
        .agg(*totals)
        .select(
            *keys,
            *[
                F.struct(
                    F.array(f"{column}_exact0", f"{column}_exact1").alias("exact"),
                    F.array(*[f"{column}_{name}" for name in columns]).alias("counters"),
                    F.col(f"{column}_pairs").alias("pairs"),
                ).alias(column)
                for column in text_columns
            ],
        )
    )


def in_descending_order(texts: DataFrame, ranges: int) -> DataFrame:
    """The rows in descending order of ``doc_id``, with ``range, guest, row``.

    ``row`` rises with that order, rows without an id come last, and rows with
    equal ids stand in the order of a hash of their texts. Every range also gets
    the first row of the next one as its ``guest``, and the last range that of
    the first, so that each row's successor is in its own range.
    """
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    sorted_rows = texts.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The upper bits of these numbers are the range. They are stored, so that every later scan sees the same.
    placed = stored(sorted_rows.withColumn("row", F.monotonically_increasing_id())).withColumn("range", F.shiftright("row", 33))
    firsts = placed.groupBy("range").agg(F.min("row").alias("first"))
    # One row for each range, so these windows and the broadcast are small.
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("first", before.alias("before"))
    stays = F.array(F.struct(F.lit(False).alias("guest"), F.col("range")), F.struct(F.lit(True).alias("guest"), F.col("before").alias("range")))
    return (
        placed.join(F.broadcast(firsts), F.col("row") == F.col("first"), "left")
        .withColumn("stay", F.explode(F.filter(stays, lambda stay: stay["range"].isNotNull())))
        .select("stay.range", "stay.guest", "row", *texts.columns)
    )


def edit_likeness(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by
    the first as many (or all) of the next document, in descending order of
    ids. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row for each row given:
    repeated ids follow each other, and rows without an id come last. Null
    texts count as empty; other columns are ignored; no rows give no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    ranges = ranges or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    following = Window.partitionBy("range").orderBy("guest", "row")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = (
        in_descending_order(texts, ranges)
        .withColumn("next_text", F.lead("text").over(following))
        .select("range", "guest", "row", "doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    )
    found = fingerprints(rows, ["range", "guest", "row", "doc_id", "n_chars", "edited_sha256"], ["text", "edited"])
    return (
        found.withColumn("next", F.lead("text").over(following))
        .where(~F.col("guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_hex(F.col("text")).alias("fingerprint"),
            as_hex(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("text"), F.col("edited")).alias("near_edited"),
            likeness(F.col("text"), F.col("next")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return edit_likeness(spark.read.parquet(f"{folder}/documents.parquet"))
