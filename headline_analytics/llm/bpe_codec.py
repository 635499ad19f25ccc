"""Byte-level BPE encoding and decoding with a transducer of frequent words.

The words that the vocabulary holds as tokens, the most frequent ones of its
language, are compiled with their ids into a minimal acyclic automaton: words share
prefixes and suffixes, and the number of words passed on the way gives each word its
place in the table of id outputs.  The automaton is a few flat arrays of bounded
size; workers receive them by broadcast and map them into memory from an unnamed
temporary file.  Words that it lacks are merged exactly, pair by pair in the order of
the merge list, and kept in a bounded cache.

Results equal those of the ``tokenizers`` library for the same file, without
added special tokens; special strings inside texts become their ids.  Null and
empty texts have no ids.  Other columns of the input are not read.
"""

from __future__ import annotations

import json
import mmap
import re
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level pre-tokeniser splits texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_WORDS = 300_000
_IRREGULAR = re.compile(r" \s| $|^ ")
_AT_WORD = re.compile(r" \S")
_WORD = re.compile(r" \S+")
_BEFORE_WORD = re.compile(r"(?= \S)")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges and ids of a tokeniser file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, before = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokeniser without normaliser or prefix space is needed")
        letters = _byte_of_letter()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        ranks = {bytes([b]): b for b in range(256)}
        for merge in model["merges"]:
            ranks.setdefault(as_bytes("".join(merge.split(" ") if isinstance(merge, str) else merge)), len(ranks))
        self.id_of_rank = np.array([ids[token] for token in ranks], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of_rank = np.array([len(token) for token in ranks])
        self.merger = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of_id = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}

    def words(self) -> list[str]:
        """Tokens that are whole words with the space before them."""
        texts = (token.decode("utf-8", "ignore") for token in self.bytes_of_id.values())
        return [text for text in texts if _WORD.fullmatch(text)]

    def merge(self, text: str) -> np.ndarray:
        return self.id_of_rank[self.merger.encode_ordinary(text)]

    def merge_each(self, units: list[str]) -> Iterator[bytes]:
        """The ids of each unit, merged in one call.

        Every unit starts with a space that a word follows, so no token crosses
        from one into the next.
        """
        ranks = np.array(self.merger.encode_ordinary("".join(units)), np.int64)
        unit_ends = np.cumsum([len(unit.encode()) for unit in units])
        ends = 4 * (np.searchsorted(np.cumsum(self.bytes_of_rank[ranks]), unit_ends) + 1)
        ids, start = self.id_of_rank[ranks].tobytes(), 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end


class Lexicon:
    """A minimal acyclic automaton from words to their ids."""

    FIELDS = ("first_edge", "label", "target", "skipped", "final", "output_at", "outputs")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.edges = arrays["label"].tobytes()
        # Views give plain numbers, which single steps read faster than array elements.
        self.first_edge, self.target, self.skipped, self.final = (
            memoryview(arrays[k]) for k in ("first_edge", "target", "skipped", "final")
        )

    @classmethod
    def compile(cls, words: dict[bytes, np.ndarray]) -> Lexicon:
        """Add words in order; a suffix that can't change any more is shared."""
        ordered = sorted(words)
        states: dict[tuple, int] = {}  # (final, edges) of a finished state -> its number
        sizes: list[int] = []

        def finish(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in states:
                states[key] = len(states)
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
            return states[key]

        path, last = [[False, []]], b""
        for word in [*ordered, None]:
            same = 0
            if word is not None:
                while same < min(len(word), len(last)) and word[same] == last[same]:
                    same += 1
            while len(path) > same + 1:
                done = finish(path.pop())
                path[-1][1].append((last[len(path) - 1], done))
            if word is None:
                break
            path += [[False, []] for _ in word[same:]]
            path[-1][0], last = True, word
        root = finish(path[0])
        first, label, target, skipped, final = [0], [], [], [], []
        for is_final, edges in states:
            passed = int(is_final)
            for byte, to in edges:
                label.append(byte)
                target.append(to)
                skipped.append(passed)
                passed += sizes[to]
            first.append(len(label))
            final.append(is_final)
        outputs = [words[word] for word in ordered]
        assert root == len(states) - 1
        return cls(
            {
                "first_edge": np.array(first, np.int32),
                "label": np.array(label, np.uint8),
                "target": np.array(target, np.int32),
                "skipped": np.array(skipped, np.int32),
                "final": np.array(final, np.uint8),
                "output_at": np.cumsum([0, *map(len, outputs)], dtype=np.int32),
                "outputs": np.concatenate(outputs).astype(np.int32) if outputs else np.empty(0, np.int32),
            }
        )

    def find(self, word: bytes) -> np.ndarray | None:
        state, place = len(self.final) - 1, 0
        for byte in word:
            edge = self.edges.find(byte, self.first_edge[state], self.first_edge[state + 1])
            if edge < 0:
                return None
            place += self.skipped[edge]
            state = self.target[edge]
        if not self.final[state]:
            return None
        at = self.arrays["output_at"]
        return self.arrays["outputs"][at[place] : at[place + 1]]

    def to_bytes(self) -> tuple[list[tuple[str, str, int]], bytes]:
        layout = [(name, self.arrays[name].dtype.str, len(self.arrays[name])) for name in self.FIELDS]
        return layout, b"".join(self.arrays[name].tobytes().ljust(-(-self.arrays[name].nbytes // 8) * 8, b"\0") for name in self.FIELDS)

    @classmethod
    def mapped(cls, layout: list[tuple[str, str, int]], content: bytes) -> Lexicon:
        """The automaton over a memory-mapped file that has no name."""
        with tempfile.TemporaryFile() as file:
            file.write(content)
            file.flush()
            memory = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arrays, at = {}, 0
        for name, kind, n in layout:
            arrays[name] = np.frombuffer(memory, kind, n, at)
            at += -(-arrays[name].nbytes // 8) * 8
        return cls(arrays)


class Encoder:
    """Encodes texts on one worker."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.cache: dict[str, bytes] = {}
        special = "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = re.compile(f"({special})") if special else None

    def _learn(self, units: set[str]) -> None:
        """Cache the ids of units: from the lexicon, or else merged exactly."""
        unseen = []
        for unit in units:
            ids = self.lexicon.find(unit.encode())
            if ids is not None:
                self.cache[unit] = ids.tobytes()
            elif _AT_WORD.match(unit):
                unseen.append(unit)
            else:
                self.cache[unit] = self.vocabulary.merge(unit).tobytes()
        if unseen:
            self.cache.update(zip(unseen, self.vocabulary.merge_each(unseen)))

    def _ordinary(self, text: str) -> bytes:
        """Ids of a text without special strings, as the bytes of 32-bit numbers."""
        # A pre-token always begins before a space that a word follows.
        if "\0" in text or _IRREGULAR.search(text):
            units = _BEFORE_WORD.split(text)
        else:
            units = text.replace(" ", "\0 ").split("\0")
        missing = set(units).difference(self.cache)
        if len(self.cache) + len(missing) > CACHE_WORDS:
            self.cache.clear()
            missing = set(units)
        self._learn(missing)
        return b"".join(map(self.cache.__getitem__, units))

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if self.special is None or not self.special.search(text):
            return np.frombuffer(self._ordinary(text), np.int32)
        parts = [
            np.int32(self.vocabulary.special[part]).tobytes() if i % 2 else self._ordinary(part) if part else b""
            for i, part in enumerate(self.special.split(text))
        ]
        return np.frombuffer(b"".join(parts), np.int32)


_encoders: dict[str, Encoder] = {}


def _encoder(run: str, shared: Broadcast) -> Encoder:
    """The encoder of a run; a worker keeps it, with its cache, for later tasks."""
    if run not in _encoders:
        content, layout, arrays = shared.value
        _encoders.clear()
        _encoders[run] = Encoder(Vocabulary(content), Lexicon.mapped(layout, arrays))
    return _encoders[run]


def encode(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id and ``ids``, the token ids of its text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    lexicon = Lexicon.compile({word.encode(): vocabulary.merge(word) for word in vocabulary.words()})
    shared, run = documents.sparkSession.sparkContext.broadcast((content, *lexicon.to_bytes())), uuid.uuid4().hex

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(run, shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids = [encoder.encode(text.as_py()) for text in rows.column(1)]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["id", "ids"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encoded, "id long, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ``ids``.

    Special tokens are written out; bytes that aren't UTF-8 become U+FFFD.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(file.read()).bytes_of_id)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([b"".join(map(token, one.values.to_numpy().tolist())).decode("utf-8", "replace") for one in ids], pa.string())

    return encoded.withColumn("decoded", text_of("ids"))
