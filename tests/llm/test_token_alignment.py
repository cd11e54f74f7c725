"""Token alignment against a plain version with the tokenizers' own libraries, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_operators import corpus
from tokoflow.llm import token_alignment


def plain_measures(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_LEVEL_FILE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_FILE}")
    with open(f"{folder}/{token_alignment.BYTE_LEVEL_FILE}", "rb") as file:
        first_bytes = token_alignment.byte_level_tokens(file.read())
    per_text = []
    for text in texts:
        sides = []
        for ids, data in (
            (first.encode(" " + (text or ""), add_special_tokens=False).ids, first_bytes.__getitem__),
            (second.encode(text or ""), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()),
        ):
            at, tokens = 0, []
            for i in ids:
                tokens.append((i, at, at := at + len(data(i))))
            sides.append((tokens, b"".join(map(data, ids))))
        whole = bool(text) and all(joined == (" " + text).encode() for _, joined in sides)
        a, b = (tokens if whole else [] for tokens, _ in sides)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        per_text.append((len(a), len(b), links, groups))
    documents = Counter(pair for _, _, links, _ in per_text for pair in set(links))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    for i, (n_a, n_b, links, groups) in enumerate(per_text):
        best = sum(documents[pair] == most[pair[0]] for pair in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield i, n_a, n_b, len(groups), len(links), best, sum(documents[pair] for pair in links), digest


def made_up_texts():
    rng = random.Random(8)
    words = "the engine of Über naïve 日本語 tokenization  12345 don't\n\n <|endoftext|> </s> <0x41> internationalization 🙂 ...".split(" ")
    say = lambda n: " ".join(rng.choices(words, k=n))  # a random text
    return [None, "", " ", "a", "▁x", "x\x00y", "  two  spaces ", *["many copies"] * 40, *(say(rng.randint(1, 60)) for _ in range(60)), say(3000)]


def test_alignment(spark):
    texts = made_up_texts()
    found = token_alignment.alignment_measures(corpus(spark, texts)).collect()
    assert sorted(map(tuple, found)) == list(plain_measures(texts))


def test_alignment_where_most_pairs_and_texts_are_joined(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 20)
    monkeypatch.setattr(token_alignment, "FREQUENT_TEXTS", 2)
    texts = made_up_texts()
    found = token_alignment.alignment_measures(corpus(spark, texts)).collect()
    assert sorted(map(tuple, found)) == list(plain_measures(texts))


def test_odd_rows(spark):
    assert token_alignment.alignment_measures(corpus(spark, [])).collect() == []
    rows = spark.createDataFrame([(None, "a b", 1), (1, "a b", 1), (1, "a b", 1), (None, None, 1)], "doc_id long, text string, key int")
    found = token_alignment.alignment_measures(rows).collect()
    assert sorted((row.doc_id or 0, row.n_a, row.count_sum) for row in found) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
