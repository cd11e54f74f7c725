"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokoflow.llm import ann, bpe, fingerprints, html_text, lm_score, mixing, substring_dedup, suffix_dedup, toxicity

DOCUMENTS = "doc_id long, text string, source string, lang string, id long, data string, spans string"


def corpus(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use inside."""
    sources = sources or [f"s{i % 3}" if i % 7 else None for i in range(len(texts))]
    return spark.createDataFrame([(i, text, source, "en", -i, "x", "y") for i, (text, source) in enumerate(zip(texts, sources))], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))  # a random text
    passage, long = say(70), say(9000)
    near = say(300).split()
    changed = near[:150] + ["changed"] + near[151:]
    return [
        None, "", "  \t\n", "one", "One two", "one two", say(49), say(50), passage, f"{say(20)} {passage} {say(9)}", f"{passage}\n{say(80)}",
        long, long, long[5000:9000] + say(5), " ".join(near), " ".join(changed), " ".join(near).upper(), "a " * 400, "b" * 700, "b" * 350, say(200),
    ]


def kept_words(texts, length=50):
    split = [(text or "").encode().split() for text in texts]
    first = {}
    for i, words in enumerate(split):
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), i)
    for i, words in enumerate(split):
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < i:
                gone |= set(range(at, at + length))
        yield i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


def test_substring_dedup(spark, texts):
    found = substring_dedup.remove_repeated_spans(corpus(spark, texts)).collect()
    assert sorted(map(tuple, found)) == list(kept_words(texts))


def test_suffix_dedup(spark, texts):
    raw, length, starts = [(text or "").encode() for text in texts], 200, {}
    for i, data in enumerate(raw):
        for at in range(len(data) - length + 1):
            starts.setdefault(data[at : at + length], []).append((i, at))
    gone = [np.zeros(len(data), bool) for data in raw]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at : at + length] = True
    want = [(i, len(d), int(g.sum()), int((np.diff(g.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(d, np.uint8)[~g])) for i, (d, g) in enumerate(zip(raw, gone))]
    found = suffix_dedup.remove_repeated_strings(corpus(spark, texts)).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == want


def test_a_passage_in_many_surroundings_is_no_repeat_of_itself(spark):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choices("abcdefgh", k=n))  # a random text
    passage = say(150)
    frame = corpus(spark, [say(300) + passage + say(300) for _ in range(300)])
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = suffix_dedup.remove_repeated_strings(frame).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert [(row.n_bytes, row.n_removed) for row in found] == [(750, 0)] * 300


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(1)
    texts = ["w " * rng.randint(1, 60) for _ in range(600)] + [None]
    frame = corpus(spark, texts)
    rows = mixing.copies_to_take(frame).collect()
    assert len(rows) == len(texts) and rows and all(row.taken <= 2 * row.size for row in rows)
    assert sorted(rows) == sorted(mixing.copies_to_take(frame.repartition(5)).collect())
    by_target = {}
    for row in rows:
        by_target.setdefault((row.source_size, row.target), []).append(row.taken)
    assert sum(target for _, target in by_target) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(abs(sum(taken) - target) <= 120 for (_, target), taken in by_target.items())
    assert mixing.mixed_documents(frame).count() == sum(row.copies for row in rows)


def test_mixing_rows_without_an_id(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRATUM_ROWS", 8)
    rng = random.Random(2)
    rows = [(None, "w " * rng.randint(1, 60), "a", i, "x", "y") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, copies string, copy string")
    found = mixing.copies_to_take(frame).collect()
    assert len(found) == 300 and sum(row.taken for row in found) == pytest.approx(found[0].target, rel=0.1)
    mixed = mixing.mixed_documents(frame, row_column="row")
    assert mixed.columns == frame.columns and {tuple(row) for row in mixed.collect()} <= set(rows)


def test_mixing_counts_words_once(spark, tmp_path):
    # Made-up rows with null and repeated ids, texts and sources.
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, "x"), (2, " \t", None), (3, "c", None), (None, "d e f", "y"), (4, "", "z")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents")
    found = mixing.copies_to_take(spark.read.parquet(f"{tmp_path}/documents"))
    assert not any("/documents/" in name for name in found.inputFiles())  # only the stored sizes are read from here on
    sizes = sorted((row.doc_id or 0, row.size, row.source_size) for row in found.collect())
    assert sizes == [(0, 0, 4), (0, 3, 3), (1, 2, 4), (1, 2, 4), (2, 0, 1), (3, 1, 1), (4, 0, 0)]


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:140] = vectors[7]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [math.nan] * 16), (960, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in ann.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), block_rows=300).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id))
    hits = 0
    for query in range(0, 900, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        assert [rank for rank, _ in sorted(found[query])] == list(range(1, 21))
        hits += len(set(best) & {i for _, i in found[query]})
    assert len(found) == 45 and hits >= 0.9 * 45 * 20


def test_tokens(spark, texts):
    rows = bpe.round_trip(corpus(spark, texts)).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((row.doc_id, row.decoded_sha256) for row in rows) == [(i, digest(text)) for i, text in enumerate(texts)]


def test_token_ids_decode_to_the_text(spark, texts):
    encoded = bpe.encode_texts(corpus(spark, texts))
    assert encoded.columns == ["doc_id", "source", "lang", "id", "data", "spans", "token_ids"]
    rows = bpe.decode_ids(encoded).collect()
    assert sorted((row.doc_id, bytes(row.decoded).decode()) for row in rows) == [(i, text or "") for i, text in enumerate(texts)]


def test_chunks_encode_like_the_whole_text(spark, texts):
    lines = bpe._rank_lines(spark, None).value
    whole = bpe.ByteBPE(lines)
    small = bpe.ByteBPE(lines, chunk_chars=40, overlap=8)
    for text in [text or "" for text in texts] + ["it's  we'll\n\n\n  x" * 30, " " * 300 + "y", "12345" * 50 + "'s", "日本語" * 60]:
        assert small.encode(text[:6000]) == whole.encoding.encode_ordinary(text[:6000])


def test_main_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article>"
        "<h1>A &amp; B</h1><p><b>First<br>line<p>so<i>me</i>  text<script>var a='</p>';</script></p><div class=comments>me too</div></article>"
        "<aside>more</aside><form>mail</form><footer>&copy;</footer></body>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "", ""), (4, "x", "<p>a &lt; b"), (5, "y", "<!-- <p>never closed")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((row.page_id, row.text, row.n_chars) for row in found) == [(1, "A & B First line some text", 26), (2, "", 0), (3, "", 0), (4, "a < b", 5), (5, "", 0)]


def test_site_furniture_is_found_by_its_importance(spark):
    pages = [(i, f"http://a.example/{i}", f"<div><div id=x1>Same text on each page</div><div id=x2>Only {i} {i * i}</div></div>") for i in range(12)]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(row.text for row in found) == sorted(f"Only {i} {i * i}" for i in range(12))


def test_toxicity_learns_from_every_label(spark):
    # Made-up texts; the insult is a word that doesn't exist, and only a few of very many labelled texts have it.
    number = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    text = F.concat(F.lit("note "), number, F.when(F.col("id") % 5000 == 0, F.lit(" zorkwit")).otherwise(F.lit("")))
    frame = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    labels = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 5000 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(frame, labels)
    assert model.base == pytest.approx(0.5 / 30_001) and model.weights["zorkwit"] == pytest.approx(6.5 / 7)


def test_toxicity_shuffles_no_text_without_a_label(spark, monkeypatch):
    # Made-up texts; the insult is a word that doesn't exist. Two have the same text, and one id has two texts.
    texts = ["a zorkwit here", "a zorkwit here", "another zorkwit", "fine weather", "more weather", *(f"no label {i}" for i in range(300))]
    frame = spark.createDataFrame([(min(i, 3) if i < 5 else i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 0)], "doc_id long, toxic int")
    sent, split = [], toxicity.split_by_ids
    monkeypatch.setattr(toxicity, "split_by_ids", lambda *given: sent.append(split(*given)) or sent[-1])
    model = toxicity.fit_toxicity(frame, labels)
    assert sorted(row.text for row in sent[0][0].collect()) == sorted(texts[i] for i in (0, 2, 3, 4))
    assert model.weights["zorkwit"] == pytest.approx(2.5 / 3) and model.base == pytest.approx(0.5 / 5)


def test_toxicity_counts_in_clean_texts_only_the_stems_of_toxic_ones(spark, monkeypatch):
    # Made-up texts; the insult is a word that doesn't exist. Equal rows count once, and null texts and ids not at all.
    texts = ["some zorkwit", "more zorkwit", "more zorkwit", "zorkwit beside weather", *["weather words nobody repeats"] * 2, "zorkwit?", None, "weather"]
    ids = [0, 1, 1, 2, 3, 3, 4, 5, None]
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 1), (None, 1)], "doc_id long, toxic int")
    counted, count = [], toxicity._count_features
    monkeypatch.setattr(toxicity, "_count_features", lambda *given: counted.append(count(*given)) or counted[-1])
    model = toxicity.fit_toxicity(frame, labels)
    assert list(model.weights) == ["zorkwit"] and model.weights["zorkwit"] == pytest.approx(3.5 / 4) and model.base == pytest.approx(0.5 / 5)
    of_toxic, of_clean = ({(row.kind, row.feature): row.n for row in rows.collect()} for rows in counted)
    assert of_toxic["texts", ""] == 3 and of_toxic["stem", "zork"] == 3 and of_toxic["stem", "weat"] == 1
    assert of_clean["texts", ""] == 1 and {kind for kind, _ in of_clean} == {"texts", "trigram"}


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(2)
    words = ["the", "river", "stone", "house", "light", "paper", "garden", "window", "table", "never"]
    texts = [" ".join(rng.choices(words, k=30) + ([["grumble", "snorkle"][i // 4 % 2]] * 2 if i % 4 == 0 else [])) + f" {i}" for i in range(200)]
    frame = corpus(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame, labels)
    for text in ("you grumble", "you gr0mbl3 grumb1e", "g r u m b l e", "SNORRRRKLE", "a sn0rk1e", "g-r-u-m-b-l-e"):
        assert model.score(text) >= 0.3, text
    for text in ("", "the house by the river", "a 1st paper, 2 tables...", "garden | window | 300"):
        assert model.score(text) < 0.3, text


def test_likeness_of_texts_counted_in_parts(spark, texts, monkeypatch):
    whole = {row.doc_id: row for row in fingerprints.edit_likeness(corpus(spark, texts), ranges=4).collect()}
    monkeypatch.setattr(fingerprints, "PART_CHARS", 20_000)
    for row in fingerprints.edit_likeness(corpus(spark, texts), ranges=4).collect():
        assert row.near_edited == pytest.approx(whole[row.doc_id].near_edited, abs=0.05)
        assert row.near_next == pytest.approx(whole[row.doc_id].near_next, abs=0.05)


def test_fingerprints(spark, texts):
    rows = {row.doc_id: row for row in fingerprints.edit_likeness(corpus(spark, texts), ranges=4).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and (rows[i].near_next == 1) == (text == following)
    assert rows[11].fingerprint == rows[12].fingerprint != rows[13].fingerprint


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(3, "c" * 9), (None, "n\nm"), (1, "a b"), (3, "c" * 9), (None, None), (1, "a b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    first, second = (sorted(fingerprints.edit_likeness(frame, ranges=ranges).collect(), key=str) for ranges in (1, 5))
    assert first == second and sorted((row.doc_id, row.n_chars) for row in first if row.doc_id) == [(1, 3), (1, 3), (3, 9), (3, 9)]
    # In descending order: 3, 3, 1, 1, then the two without an id in either order, then 3 again.
    edits = {hashlib.sha256(text.encode()).hexdigest() for text in ("c" * 9, "c" * 5 + "a b", "a a", "a n", "a ", "n\nc", "n\n", "")}
    assert len(first) == 6 and {row.edited_sha256 for row in first} <= edits
    assert [row.near_next for row in first if row.doc_id].count(1.0) == 2


def test_fingerprints_ignore_the_order_of_paragraphs(spark):
    found = fingerprints.edit_likeness(corpus(spark, ["a b c\nd e\nf", "f\na b c\nd e", "f\na b c d e"])).collect()
    by_id = {row.doc_id: row for row in found}
    assert by_id[0].fingerprint == by_id[1].fingerprint != by_id[2].fingerprint
    assert by_id[1].near_next == 1 > by_id[2].near_next


def test_likeness_estimates_the_cosine_of_word_pairs(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    ground = rng.choices(words, k=800)
    texts = [" ".join(ground[:keep] + rng.choices(words, k=800 - keep)) for keep in (800, 600, 400, 800, 100, 0)]

    def cosine(a, b):
        a, b = (Counter(zip(["", *text.split()], text.split())) for text in (a, b))
        return sum(a[pair] * b[pair] for pair in a) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))

    for row in fingerprints.edit_likeness(corpus(spark, texts)).collect():
        assert row.near_next == pytest.approx(cosine(texts[row.doc_id], texts[row.doc_id - 1]), abs=0.25)


def test_language_model(spark, texts):
    held = F.col("doc_id") % 5 == 0
    rows = {row.doc_id: row for row in lm_score.score_texts(corpus(spark, texts), held).collect()}
    tokens = [["".join(c.lower() if c < "\x80" else c for c in text or "").encode().split() for text in texts]][0]
    tokens = [[*words, "end"] for words in tokens]
    counts = {}
    for i, words in enumerate(tokens):
        for word in words if i % 5 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts.get(word, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_lattice_adds_up_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab", b"ba"]
    scores = np.log([0.1, 0.2, 0.1, 0.2, 0.1, 0.2, 0.1])
    chance = dict(zip(pieces, np.exp(scores)))

    def total(rest: bytes) -> float:
        return 1.0 if not rest else sum(p * total(rest[len(piece) :]) for piece, p in chance.items() if rest.startswith(piece))

    words = [b"abab", b"b", b"aab", b"ba" * 20]
    found, uses = lm_score.Lattice(pieces, scores).marginals(*lm_score.spaced(words[:3]), weights=np.ones(3))
    assert np.exp(found) == pytest.approx([total(b" " + word) for word in words[:3]])
    assert sum(uses * [len(piece) for piece in pieces]) == pytest.approx(sum(len(word) + 1 for word in words[:3]))
    assert np.isfinite(lm_score.Lattice(pieces, scores).marginals(*lm_score.spaced(words))[0]).all()


def test_lattice_takes_words_and_pieces_of_any_length():
    pieces = [b" ", b"a", b"b", b"ab" * 10, b" " + b"ab" * 8]
    chances = [0.3, 0.001, 0.002, 0.3, 0.2]
    words = [b"ab" * 23, b"ab" * 3000, b"b", b"a" * 70]
    found, uses = lm_score.Lattice(pieces, np.log(chances)).marginals(*lm_score.spaced(words), weights=np.ones(4))
    for word, total in zip(words, found):
        word, sums = b" " + word, [0.0]
        for end in range(1, len(word) + 1):
            sums.append(np.logaddexp.reduce([sums[end - len(p)] + math.log(c) for p, c in zip(pieces, chances) if word[:end].endswith(p)]))
        assert total == pytest.approx(sums[-1])
    assert sum(uses * [len(piece) for piece in pieces]) == pytest.approx(sum(len(word) + 1 for word in words))
