"""Near-duplicate documents by SimHash, found with Golay-code fuzzy keys.

A document's fingerprint holds, per bit, the majority over the hashes of its
word shingles; near copies differ in few bits. To find all pairs within four
bits without comparing everything, the fingerprint is cut into three segments
of at most 23 bits. The binary Golay code gives a segment one or six codeword
numbers such that segments within two bits of each other always share one.
However four errors fall on three segments, one segment has at most two of them
while two of the four half segments beside it have none. So two fingerprints
within four bits share a key made of a codeword number and two exact halves.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.llm.common import packed, store
from fleetfold.llm.components import components

SEED = 42
MAX_BITS = 4  # the keys below are complete up to this distance

# Segments of the fingerprint: first bit and width of their two halves.
SEGMENTS = [(0, 11, 11), (22, 11, 10), (43, 11, 10)]

# Generator polynomial of the cyclic [23, 12] Golay code.
GENERATOR = 0b101011100011


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash over shingles of ``shingle`` words, ASCII lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[: -shingle].tolist()]
        hashed = xxhash.xxh64_intdigest
        hashes = [hashed(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(shingle: int):
    """Column function: the SimHash of whole texts as a signed 64-bit number."""

    @F.pandas_udf(T.LongType())
    def hashed(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle) for x in text], dtype="int64")

    return hashed


def _remainders(words: np.ndarray) -> np.ndarray:
    """23-bit words modulo the generator: words of equal remainder have equal errors."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """Per remainder, the up to six error patterns that lead to codewords nearby (-1: none).

    A word within two bits of a codeword leads to that one alone. Any other is
    three bits from one codeword and four bits from five more.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = np.full((2048, 6), -1)
    used = np.zeros(2048, int)
    for remainder, pattern in zip(_remainders(patterns).tolist(), patterns.tolist()):
        table[remainder, used[remainder]] = pattern
        used[remainder] += 1
    return table


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, keys): fingerprints within four bits have a key in common."""
    patterns = _error_patterns()
    prints = prints.view(np.uint64)
    part = lambda start, width: (prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
    halves = [(part(s, a), part(s + a, b)) for s, a, b in SEGMENTS]
    rows, keys = [], []
    for j, (start, a, b) in enumerate(SEGMENTS):
        segment = part(start, a + b)
        errors = patterns[_remainders(segment)]
        codeword = (segment[:, None] ^ errors) >> 11
        row, column = np.nonzero(errors >= 0)
        codeword = codeword[row, column]
        others = [h for i in range(3) if i != j for h in halves[i]]
        for k, (x, y) in enumerate(combinations(others, 2)):
            kind = 6 * j + k
            rows.append(row)
            keys.append(((kind << 12 | codeword) << 11 | x[row]) << 11 | y[row])
    return np.concatenate(rows), np.concatenate(keys)


def _emit_keys(batches):
    for batch in batches:
        prints = batch["fp"].to_numpy(np.int64)
        for at in range(0, len(prints), 2000):  # about 100 keys each
            block = prints[at : at + 2000]
            row, key = fuzzy_keys(block)
            yield pd.DataFrame({"k": key, "fp": block[row]})


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, root`` of every distinct ``fp`` that another one is within ``max_bits`` of.

    Rows of one key are compared with the smallest fingerprint among them, its
    pivot, which settles most of a large group of near copies with one link
    each. Only what is then still in another component than its pivot is
    compared with the other rows of the key, so no link is lost and no group is
    expanded into all its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    keyed = prints.mapInPandas(_emit_keys, "k long, fp long")
    near = f"bit_count(fp ^ pivot) <= {max_bits}"
    members = keyed.selectExpr(
        "k", "fp", "first(fp) OVER (PARTITION BY k ORDER BY fp ROWS UNBOUNDED PRECEDING) AS pivot"
    ).filter("fp != pivot")
    members = store(members.withColumn("near", F.expr(near)), "near")
    first = members.filter("near").select(F.col("fp").alias("a"), F.col("pivot").alias("b"))
    roots = store(components(first), "roots")

    def rooted(df: DataFrame, node: str, root: str) -> DataFrame:
        named = roots.select(F.col("node").alias(node), F.col("root").alias(root))
        return df.join(named, node, "left").withColumn(root, F.coalesce(root, node))

    apart = rooted(rooted(members.filter("NOT near"), "fp", "r"), "pivot", "pr").filter("r != pr")
    apart = store(apart.select("k", "fp", "r"), "apart")
    beside = rooted(members.join(apart.select("k").distinct(), "k", "left_semi"), "fp", "r2")
    second = apart.join(
        beside.select("k", F.col("fp").alias("fp2"), "r2"), "k"
    ).filter(f"r != r2 AND bit_count(fp ^ fp2) <= {max_bits}")
    found = store(second.select(F.col("fp").alias("a"), F.col("fp2").alias("b")).distinct(), "late")
    if found.isEmpty():
        return roots
    return components(
        roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(found)
    )


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle: int = 4,
    max_bits: int = MAX_BITS,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``is_first`` to every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to, itself
    included. ``is_first`` marks exactly one row of each component, one with
    that id. Null and wordless texts have fingerprint 0 and are linked like any
    other; a component without any id has a null ``component_id``; repeated rows
    are all returned; an empty table stays empty. Input columns with the name of
    an added one are replaced. ``keep_text=False`` leaves the text out of the result.
    """
    added = ["fingerprint", "component_id", "is_first"]
    keep = [c for c in docs.columns if c.lower() not in added]
    if not keep_text:
        keep.remove(text)
    rows = docs.select(
        packed(keep),
        F.col(doc_id).alias("id"),
        fingerprint(shingle)(F.col(text)).alias("fp"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = store(rows, "fingerprints")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    prints = rows.groupBy("fp").agg(F.min(order).alias("first"))
    prints = store(prints, "prints")
    roots = link_fingerprints(prints.select("fp"), max_bits)
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    # Written first, so that the join can split a component with very many fingerprints.
    heads = store(rooted.groupBy("root").agg(F.min("first").alias("head")), "heads")
    heads = rooted.join(heads, "root").select(
        "fp", F.col("head.id").alias("component"), F.col("head.row").alias("head_row")
    )
    return rows.join(heads, "fp").select(
        "_in.*",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
        (F.col("row") == F.col("head_row")).alias("is_first"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, keep_text=False).select("doc_id", "fingerprint", "component_id")
