"""Byte-pair encoding of whole documents, and decoding.

White space separates tokens, so words are encoded once each and remembered.
Text without white space can be very long, and byte-pair merging slows down
with its length. It is encoded as a tree: halves down to short pieces are
encoded together, and going up, a growing window around each join is encoded
again until it agrees with both sides. The result is exactly that of encoding
the text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
PIECE = 32  # characters of unsplit text that are encoded at once
REMEMBERED = 400_000  # words a worker remembers before it starts afresh

# Token id, first character and end of each token.
Tokens = list[tuple[int, int, int]]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_at(tokenizer: Tokenizer, text: str, start: int, end: int) -> Tokens:
    code = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(i, start + a, start + b) for i, (a, b) in zip(code.ids, code.offsets)]


def _agreement(side: Tokens, window: Tokens, last: bool) -> tuple[int, int] | None:
    """Positions (in ``side``, in ``window``) before which or after which both run alike.

    Both have the same token before and after that place, with a character's
    border between them. The outermost such place is taken: the first in the
    window, or with ``last`` the last.
    """
    places = {(x, y): i + 1 for i, (x, y) in enumerate(zip(side, side[1:])) if x[1] < y[1] and x[2] <= y[1]}
    order = range(len(window) - 1, 0, -1) if last else range(1, len(window))
    for j in order:
        if at := places.get((window[j - 1], window[j])):
            return at, j
    return None


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int) -> Tokens:
    """Tokens of ``text[start:end]`` from those of its parts before and after ``cut``."""
    reach = PIECE // 2
    while True:
        a, b = max(start, cut - reach), min(end, cut + reach)
        window = _encode_at(tokenizer, text, a, b)
        head, tail = (0, 0), (len(right), len(window))
        if a > start:
            near = next((i for i in range(len(left), 0, -1) if left[i - 1][1] < a), 0)
            head = _agreement(left[near:], window, last=False)
            head = head and (near + head[0], head[1])
        if b < end:
            near = next((i for i, t in enumerate(right) if t[2] > b), len(right))
            tail = _agreement(right[:near], window, last=True)
        if head and tail and head[1] <= tail[1]:
            return left[: head[0]] + window[head[1] : tail[1]] + right[tail[0] :]
        reach *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, piece: int = PIECE) -> list[int]:
    """Token ids of a text of any length, joined from its halves."""
    if len(text) <= piece:
        return tokenizer.encode(text, add_special_tokens=False).ids
    bounds = [0, len(text)]
    while bounds[1] - bounds[0] > piece:  # halves of halves
        bounds = sorted({*bounds, *((a + b) // 2 for a, b in zip(bounds, bounds[1:]))})
    codes = tokenizer.encode_batch([text[a:b] for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
    parts = [
        (a, b, [(i, a + x, a + y) for i, (x, y) in zip(code.ids, code.offsets)])
        for a, b, code in zip(bounds, bounds[1:], codes)
    ]
    while len(parts) > 1:
        joined = [
            (a, b, _join(tokenizer, text, left, right, a, cut, b))
            for (a, cut, left), (_, b, right) in zip(parts[::2], parts[1::2])
        ]
        parts = joined + parts[2 * len(joined) :]
    return [i for i, _, _ in parts[0][2]]


def _encode_words(tokenizer: Tokenizer, known: dict[bytes, bytes], words: set[bytes]) -> None:
    """Put the ids of new words, as 32-bit numbers in bytes, into ``known``."""
    short = []
    for word in words:
        text = word.decode()
        if len(text) <= PIECE:
            short.append((word, text))
        else:
            known[word] = np.array(encode_unsplit(tokenizer, text), np.int32).tobytes()
    for at in range(0, len(short), 5000):  # one call for many words, cut apart by their places
        block = short[at : at + 5000]
        code = tokenizer.encode("\n".join(text for _, text in block), add_special_tokens=False)
        ids = np.array(code.ids, np.int32)
        ends = np.cumsum([len(text) + 1 for _, text in block])
        cuts = np.searchsorted([a for a, _ in code.offsets], ends).tolist()
        for (word, _), a, b in zip(block, [0, *cuts], cuts):
            known[word] = ids[a:b].tobytes()


class TextEncoder:
    """Token ids of whole texts, one after the other, by the tokenizer file at ``path``."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        self.tokenizer = load_tokenizer(path)
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        if new := set(words).difference(self.known):
            if len(self.known) > self.remembered:
                self.known.clear()
                new = set(words)
            _encode_words(self.tokenizer, self.known, new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


def encoder(path: str, remembered: int = REMEMBERED):
    """Column function: token ids of whole texts by the tokenizer file at ``path``; null counts as empty.

    Remembering fewer words takes more time and less memory; the ids are the same.
    """

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = TextEncoder(path, remembered)
        for texts in batches:
            yield pd.Series([ids(text) for text in texts])

    return encode


def decoder(path: str):
    """Column function: the text of token ids, special tokens included; null stays null."""

    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(path)
        return pd.Series([None if x is None else tokenizer.decode(x, skip_special_tokens=False) for x in ids])

    return decode


def round_trip(path: str):
    """Column function: token count and SHA-256 digests of the ids and of the text decoded from them.

    One worker encodes and decodes a text before it takes the next, so neither
    the ids nor the decoded texts of a batch are held or sent back.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(path)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode(text).tolist()
                decoded = encode.tokenizer.decode(ids, skip_special_tokens=False)
                written = " ".join(map(str, ids))
                rows.append((len(ids), sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", round_trip(path)("text").alias("_made")).select("doc_id", "_made.*")
