from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "same words same words", "é̂ 日本語 🎉 <s> </s> <|endoftext|>", " leading  double   spaces \r\n\n trailing "]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: random ones, copies, near copies, shared passages and odd rows."""
    make = random.Random(4)
    words = ["".join(make.choices("abcdeéß", k=make.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(make.choices(words, k=n))
    passage, base = prose(60), prose(200).split(" ")
    found = [prose(make.randint(1, 300)) for _ in range(40)]
    found += [f"{prose(30)}\n{passage}\n{prose(30)}" for _ in range(8)]
    for _ in range(12):  # near copies of one text
        own = list(base)
        for at in make.sample(range(len(own)), make.randint(0, 8)):
            own[at] = make.choice(words)
        found.append(" ".join(own))
    found += [found[0], found[0], found[1].upper(), (prose(12) + " ") * 9, prose(5000)]
    return found + ODD_TEXTS


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids, an id that is null, a repeated row and clashing column names."""
    rows = [(i, text, "en", "site", 7, "x") for i, text in enumerate(texts)]
    rows += [(None, "a text without an id " * 8, None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
