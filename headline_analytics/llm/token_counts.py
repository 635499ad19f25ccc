"""Token counts of texts under a SentencePiece BPE model.

Lengths of the words that the model holds as pieces, the most frequent ones of its
language, are computed once and broadcast as a hash table of bounded size.  Workers
look up each word there, encode the words it lacks and remember their lengths in a
bounded cache.
No pre-token is ever shuffled.

The sum over pre-tokens equals the length of the encoded text because no piece
of such a model continues over a space; a model for which that doesn't hold
encodes whole texts.  Null and empty texts have no tokens.  Special strings such
as ``<s>`` inside a text are ordinary text.  Rows are counted one by one, and only
the text column is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

CACHE_WORDS = 300_000
SPACE = "▁"  # how pieces write a space
_UNIT = re.compile(" ( *[^ ]*)")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def splits_at_spaces(model: bytes) -> bool:
    """Whether texts may be encoded word by word under this model."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = spec.normalizer_spec
    return (
        not normal.precompiled_charsmap
        and normal.add_dummy_prefix
        and normal.escape_whitespaces
        and not normal.remove_extra_whitespaces
        and not spec.trainer_spec.treat_whitespace_as_suffix
        and all(p.type in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for p in spec.pieces)
        and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
    )


def model_words(model: bytes) -> set[str]:
    """Pieces that are whole words, without the space before them."""
    pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
    return {p.piece[1:] for p in pieces if p.type == _NORMAL and p.piece[0] == SPACE and SPACE not in p.piece[1:] and len(p.piece) > 1}


class TokenCounter:
    """Counts tokens on one worker; ``known`` maps frequent words to lengths."""

    def __init__(self, model: bytes, by_word: bool, known: dict[str, int]):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.by_word = by_word
        self.known, self.lengths = known, dict(known)
        self.lone_space = len(self.encoder.encode("a ")) - len(self.encoder.encode("a"))

    def add(self, words: set[str]) -> None:
        """Learn the lengths of words not known yet."""
        missing = list(words.difference(self.lengths))
        if len(self.lengths) + len(missing) > CACHE_WORDS + len(self.known):
            self.lengths = dict(self.known)
            missing = list(words.difference(self.lengths))
        ids = self.encoder.encode(missing, num_threads=1) if missing else []
        self.lengths.update(zip(missing, map(len, ids)))
        if "" in words:  # a space that no word follows
            self.lengths[""] = self.lone_space

    def count(self, texts: list[str | None]) -> list[int]:
        if not self.by_word:
            return [len(self.encoder.encode(text or "", num_threads=1)) for text in texts]
        words = [self._words(text) if text else [] for text in texts]
        self.add(set().union(*words))
        length = self.lengths.__getitem__
        return [sum(map(length, some)) for some in words]

    @staticmethod
    def _words(text: str) -> list[str]:
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return _UNIT.findall(" " + text.replace(SPACE, " "))
        return text.split(" ")


def token_counter(documents: DataFrame, model_file: str) -> Callable[[str], Column]:
    """A column function that gives the number of tokens of a text column.

    The function works on any texts of the session of ``documents``.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    local = TokenCounter(model, splits_at_spaces(model), {})
    local.add(model_words(model) if local.by_word else set())
    shared = documents.sparkSession.sparkContext.broadcast((model, local.by_word, local.lengths))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)  # for one task, so that its cache ends with it
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), 256):
                counts += counter.count(texts[at : at + 256].to_pylist())
            yield pa.array(counts, pa.int64())

    return n_tokens
