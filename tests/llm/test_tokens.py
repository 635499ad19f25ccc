from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from headline_analytics.llm import bpe_codec, packing, token_counts


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(documents, texts):
    file = _file("piece_bpe_32k.model")
    n_tokens = token_counts.token_counter(documents, file)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in documents.select("text", n_tokens("text").alias("n")).collect():
        assert row.n == len(model.encode(row.text or ""))


@pytest.mark.parametrize("text", ["", " ", "  ", "a ", " a", "a  b", "x▁y", "\n a", "a\x1cb\x85 c　", "a\0b <unk>"])
def test_odd_spaces(text):
    file = _file("piece_bpe_32k.model")
    with open(file, "rb") as model:
        counter = token_counts.TokenCounter(model.read(), True, {})
    assert counter.count([text, None]) == [len(counter.encoder.encode(text)), 0]


def test_codec_equals_the_library(documents, no_documents):
    file = _file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    encoded = bpe_codec.decode(bpe_codec.encode(documents, file), file)
    for row in encoded.join(documents, "doc_id").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe_codec.encode(no_documents, file).count() == 0


def test_codec_on_random_characters():
    file = _file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as content:
        vocabulary = bpe_codec.Vocabulary(content.read())
    encoder = bpe_codec.Encoder(vocabulary, bpe_codec.Lexicon.compile({b" the": vocabulary.merge(" the")}))
    make = random.Random(8)
    for _ in range(2000):
        text = "".join(make.choices(" the'sdrl\n\t\0 \x1c\x85é̂日1½!.-_🎉", k=make.randint(1, 30)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_lexicon_shares_suffixes():
    import numpy as np

    words = {w.encode(): np.array([i, i + 1], np.int32) for i, w in enumerate(["walking", "talking", "walk", "talk", "", "é"])}
    lexicon = bpe_codec.Lexicon.mapped(*bpe_codec.Lexicon.compile(words).to_bytes())
    assert all(lexicon.find(word).tolist() == ids.tolist() for word, ids in words.items())
    assert lexicon.find(b"walki") is None and lexicon.find(b"x") is None
    assert len(lexicon.final) < 12


def test_widths_have_the_least_padding():
    from itertools import combinations

    histogram = {3: 5, 4: 1, 9: 7, 10: 2, 30: 1, 31: 4}
    padding = lambda widths: sum(n * (min(w for w in widths if w >= length) - length) for length, n in histogram.items())
    for k in (1, 2, 3, 6, 9):
        choices = [(*some, 31) for r in range(min(k, 6)) for some in combinations([3, 4, 9, 10, 30], r)]
        assert padding(packing.best_widths(histogram, k)) == min(map(padding, choices))
    assert packing.best_widths({}, 4) == []


def test_every_token_is_packed_once(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(packing, "_SHARD_ROWS", 20)
    lengths = [None, 0, 1, 7, 7, 7, 50, 120, *range(1, 60)]
    rows = spark.createDataFrame(list(enumerate(lengths)) + [(3, 7)], "doc_id long, length long")
    packed = packing.pack(rows, F.col("length"), max_tokens=50, n_buckets=3, batch_tokens=200).collect()
    places = [(r.width, r.batch, r.slot) for r in packed if r.width]
    assert len(places) == len(set(places))
    assert sum(r.n_tokens or 0 for r in packed) == sum(length or 0 for length in lengths) + 7
    assert {r.doc_id for r in packed if r.width is None} == {0, 1}
    assert all((r.slot + 1) * r.width <= 200 and r.n_tokens <= r.width for r in packed if r.width)
    assert packing.pack(rows.where("false"), F.col("length")).count() == 0


def test_frequent_words_come_from_the_tokeniser_alone():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        words = bpe_codec.Vocabulary(file.read()).words()
    assert " the" in words and all(word[0] == " " and word[1:].strip() for word in words)
    with open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as file:
        assert "the" in token_counts.model_words(file.read())
