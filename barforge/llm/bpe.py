"""Byte-pair encoding and decoding with segment trees.

Reads the merge table of a ``tokenizers`` JSON file whose model is BPE with a word-end
suffix over byte-level symbols. A word's adjacent pairs are the leaves of a segment tree
that holds ``rank * width + position``; its root is the leftmost pair of lowest rank. A
merge changes at most three leaves, each updated along its path to the root, until no
pair is left to merge. Words of like length are encoded together, one tree per row of a
matrix. Each worker remembers the words it has encoded, up to a fixed number.

Defined results: a null or empty text has no tokens and decodes to an empty text.
"""

import json
import os
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.batches import text_function
from barforge.sources.tables import read_table

REMEMBERED_WORDS = 100_000
TREE_CELLS = 1 << 18
NO_PAIR = np.iinfo(np.int64).max


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself for visible Latin-1 characters, else the next unused one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Symbols and merges as arrays; pair keys are ``left id * size + right id``, sorted."""

    tokens: list[str]
    inner: np.ndarray
    final: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    words: str

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        tokens = [""] * size
        for token, k in [*ids.items(), *special.items()]:
            tokens[k] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs])
        order = np.argsort(keys)
        return cls(
            tokens, np.array([ids[c] for c in byte_symbols()]), np.array([ids[c + suffix] for c in byte_symbols()]),
            keys[order], order, np.array([ids[a + b] for a, b in pairs]), special,
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        )

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Tree values of pairs; a negative symbol stands for none."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at] * width + position, NO_PAIR)


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> list[np.ndarray]:
    """Token ids of each word, given as UTF-8 bytes."""
    out: list = [None] * len(words)
    by_width: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_width.setdefault(1 << max(0, len(word) - 1).bit_length(), []).append(k)
    for width, members in by_width.items():
        step = max(1, TREE_CELLS // width)
        for at in range(0, len(members), step):
            part = members[at:at + step]
            for k, ids in zip(part, _merge(vocabulary, [words[k] for k in part], width)):
                out[k] = ids
    return out


def _merge(vocabulary: Vocabulary, words: list[bytes], width: int) -> list[np.ndarray]:
    """Encode words of at most ``width`` bytes, one segment tree in each row."""
    count, sizes = len(words), np.array([len(w) for w in words])
    column = np.arange(width)
    filled = column < sizes[:, None]
    symbols = np.full((count, width + 1), -1)
    inside = symbols[:, :width]
    inside[filled] = vocabulary.inner[np.frombuffer(b"".join(words), np.uint8)]
    ends = np.array([w[-1] for w in words])
    symbols[np.arange(count), sizes - 1] = vocabulary.final[ends]
    after = np.tile(column + 1, (count, 1))
    before = np.tile(np.arange(-1, width), (count, 1))

    tree = np.full((count, 2 * width), NO_PAIR)
    tree[:, width:] = vocabulary.leaves(symbols[:, :-1], symbols[:, 1:], column, width)
    level = width
    while level > 1:
        half = level // 2
        tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level = half

    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        rank, left = np.divmod(tree[rows, 1], width)
        gone = after[rows, left]
        new = vocabulary.merged[rank]
        right = np.where(gone < width, after[rows, np.minimum(gone, width - 1)], width)
        symbols[rows, left], symbols[rows, gone] = new, -1
        after[rows, left], before[rows, right] = right, left
        prior = before[rows, left]
        earlier = np.where(prior >= 0, symbols[rows, prior], -1)
        changed = np.concatenate([left, gone, np.where(prior >= 0, prior, left)])
        own = np.concatenate([rows, rows, rows])
        here = vocabulary.leaves(new, symbols[rows, right], left, width)
        values = [here, np.full(len(rows), NO_PAIR), np.where(prior >= 0, vocabulary.leaves(earlier, new, prior, width), here)]
        node = changed + width
        tree[own, node] = np.concatenate(values)
        while node[0] > 1:
            node = node >> 1
            tree[own, node] = np.minimum(tree[own, 2 * node], tree[own, 2 * node + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    kept = inside >= 0
    return np.split(inside[kept].astype(np.int32), np.cumsum(kept.sum(axis=1))[:-1])


class Encoder:
    """Encodes texts in one worker process, remembering words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.words)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text after normalisation, special tokens as words of their own."""
        parts = self.special.split(text) if self.vocabulary.special else [text]
        out = []
        for part in parts:
            if part in self.vocabulary.special:
                out.append(part)
            elif part:
                normal = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += self.words.findall(normal.lower())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words} - self.known.keys())
        plain = [w for w in new if w not in self.vocabulary.special]
        for word, ids in zip(plain, merge_words(self.vocabulary, [w.encode() for w in plain])):
            self.known[word] = ids.tobytes()
        for word in self.vocabulary.special.keys() & new:
            self.known[word] = np.int32(self.vocabulary.special[word]).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow list array over packed 32-bit ids."""
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


_ENCODERS: dict[int, Encoder] = {}


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """Ids to text. The vocabulary's file names no decoder, so the tokens are joined by
    spaces, special ones included."""
    return " ".join(map(vocabulary.tokens.__getitem__, ids))


def round_trip_column(spark: SparkSession, vocabulary: Vocabulary):
    """Column function: text to ``struct<ids array<int>, decoded string>``.

    Both directions run in one function, so that a task needs one Python worker, not two.
    """
    mark = hash((len(vocabulary.tokens), vocabulary.words, vocabulary.merged.tobytes()))

    def convert(texts: list[str]) -> dict[str, pa.Array]:
        if mark not in _ENCODERS:
            _ENCODERS[mark] = Encoder(vocabulary)
        encoded = _ENCODERS[mark].encode(texts)
        decoded = [decode(vocabulary, np.frombuffer(e, np.int32)) for e in encoded]
        return {"ids": id_lists(encoded), "decoded": pa.array(decoded, pa.string())}

    fields = {"ids": pa.list_(pa.int32()), "decoded": pa.string()}
    return text_function(spark, convert, "ids array<int>, decoded string", fields)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again.

    Columns: ``doc_id, n_tokens``, ``ids_sha256`` (of the decimal ids joined by a space)
    and ``decoded_sha256`` (of the decoded text).
    """
    vocabulary = Vocabulary.load(tokenizer or default_tokenizer())
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", round_trip_column(spark, vocabulary)("text").alias("both")).select("doc_id", "both.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )
