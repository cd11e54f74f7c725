"""The corpus pipeline's stages, on texts made up for the tests."""

import random

import corpus_pipeline
from tokoflow.llm.columns import stored


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(8)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))  # a random text
    twice, nameless, one, other, copied = (say() for _ in range(5))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (2, one), (2, other), (3, ""), (3, ""), (4, None), (None, copied), (9, copied), (7, copied)]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = stored(docs.selectExpr("*", "monotonically_increasing_id() AS row_id"))

    docs = stored(corpus_pipeline.without_near_duplicates(spark, docs, ""))
    want = {(1, twice), (None, nameless), (2, one), (2, other), (3, ""), (4, None), (7, copied)}
    found = [(row.doc_id, row.text) for row in docs.collect()]
    assert len(found) == len(want) and set(found) == want

    docs = stored(corpus_pipeline.without_repeated_passages(spark, docs, ""))
    found = [(row.doc_id, row.text or None) for row in docs.collect()]
    assert len(found) == len(want) and set(found) == {(i, text or None) for i, text in want}

    mixed = corpus_pipeline.in_target_mix(spark, docs, "").collect()
    assert {(row.doc_id, row.text or None) for row in mixed} <= set(found)
    assert max(mixed.count(row) for row in mixed) <= 2


def test_whole_run(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    say = lambda n: " ".join(rng.choices(words, k=n))  # a random text
    clean, copied = [say(60) for _ in range(40)], say(60)
    # The rude word is made up for the test.
    toxic = [f"{say(30)} zorkwit {say(29)}" for _ in range(40)]
    texts = [*clean, copied, copied, None, "", *toxic]
    rows = [(i, text, "en", "web", len(text or ""), f"r{i}", 0.5) for i, text in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row_id string, toxicity double"
    labels = [(i, 1, int(text in toxic)) for i, text in enumerate(texts) if text]

    def run(name, rows, labels):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return corpus_pipeline.run(spark, folder)

    found = run("some", rows, labels)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    ids = {row.doc_id for row in found.collect()}
    # One source's target is one and a half times its size, so every document stays at least once.
    assert ids == {*range(40), 40, 42, 43}
    first = corpus_pipeline.without_toxic(spark, spark.read.parquet(str(tmp_path / "some/documents.parquet")), str(tmp_path / "some"))
    assert {(row.row_id, row.toxicity) for row in first.collect()} == {(f"r{i}", 0.5) for i in range(44)}
    assert run("none", [], []).count() == 0
