"""Document fingerprints: a Merkle tree over sections, paragraphs and passages.

Passages are hashed; a paragraph's hash is that of its passages' hashes, a
section's that of its paragraphs', and the root's that of its sections'. Equal
roots mean equal texts. Where roots differ, only branches with different hashes
are followed, down to the passages that changed. The text itself says where a
passage ends, in any script, so an edit changes only the passages around it. A text
too short for that has its sentences as passages.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfold.llm.common import store

_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
_SECTION = re.compile(r".*?\n[^\S\n]*\n+|.+", re.S)
_SENTENCE = re.compile(r".*?[.!?]\s+|.+", re.S)

_SIZE = 16  # bytes of a hash while the tree is built
_ROOT, _BRANCH, _LEAF = 32, 8, 8  # hexadecimal digits of it that the fingerprint keeps

_REACH = 64  # characters to either side that decide whether a passage ends; a power of two
_SEEN = 8  # characters whose hash is compared


def _hash(data: bytes) -> bytes:
    return blake2b(data, digest_size=_SIZE).digest()


def passage_ends(text: str) -> list[int]:
    """Places inside ``text`` where a passage ends, more than ``_REACH`` characters apart.

    These are the places whose preceding characters have a smaller hash than those
    of all others in reach. So they move with the text around them, and text that only
    repeats itself has none.
    """
    if len(text) <= _REACH:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(len(codes) - _SEEN + 1, np.uint32)
    for k in range(_SEEN):
        hashes = hashes * np.uint32(0x9E3779B1) + codes[k : k + len(hashes)]
    hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA77)
    edge = np.full(_REACH, 2**32 - 1, np.uint32)
    least = np.concatenate([edge, hashes, edge])
    for width in 2 ** np.arange(_REACH.bit_length() - 1):
        least = np.minimum(least[:-width], least[width:])
    # Now least[i] is the smallest hash of _REACH places, the first one being i - _REACH.
    before, after = least[: len(hashes)], least[_REACH + 1 :]
    return (np.flatnonzero((hashes < before) & (hashes < after)) + _SEEN).tolist()


def fingerprint(text: str | None) -> str:
    """The tree as ``root:section(paragraph.passage.passage,paragraph.passage)section(...)``.

    Every node is the start of its hash in hexadecimal. Null counts as empty.
    """
    text = text or ""
    sections, tops, start = [], [], 0
    ends = iter([*passage_ends(text), len(text)])
    cut = next(ends)
    for section in _SECTION.findall(text):
        paragraphs, branches = [], []
        for paragraph in _PARAGRAPH.findall(section):
            leaves, stop = [], start + len(paragraph)
            while start < stop:
                end = min(cut, stop)
                leaves.append(_hash(text[start:end].encode()))
                start = end
                if start == cut < len(text):
                    cut = next(ends)
            branches.append(_hash(b"".join(leaves)))
            if len(text) <= _REACH:
                leaves = [_hash(sentence.encode()) for sentence in _SENTENCE.findall(paragraph)]
            paragraphs.append(".".join([branches[-1].hex()[:_BRANCH], *[x.hex()[:_LEAF] for x in leaves]]))
        tops.append(_hash(b"".join(branches)))
        sections.append(f"{tops[-1].hex()[:_BRANCH]}({','.join(paragraphs)})")
    return f"{_hash(b''.join(tops)).hex()[:_ROOT]}:{''.join(sections)}"


def _unequal(a: list[str], b: list[str], node: int) -> tuple[list[str], list[str], int]:
    """The branches of two lists without those whose hash both have, and the passages in these."""
    common = Counter(x[:node] for x in a) & Counter(x[:node] for x in b)
    if not common:
        return a, b, 0
    shared, rest = 0, ([], [])
    for side, branches in enumerate((a, b)):
        left = common.copy()
        for x in branches:
            if left[x[:node]] > 0:
                left[x[:node]] -= 1
                shared += (x.count(".") or 1) * (side == 0)
            else:
                rest[side].append(x)
    return *rest, shared


def likeness(a: str, b: str) -> float:
    """Share of passages that two fingerprints have in common, from 0 to 1.

    Equal sections count whole, then equal paragraphs of the other sections,
    then equal passages of the other paragraphs.
    """
    if a[:_ROOT] == b[:_ROOT]:
        return 1.0
    total = a.count(".") + b.count(".")
    if not total:
        return 0.0
    left, right = ([x for x in t[_ROOT + 1 :].split(")") if x] for t in (a, b))
    left, right, same = _unequal(left, right, _BRANCH)
    left, right = ([p for s in side for p in s[_BRANCH + 1 :].split(",")] for side in (left, right))
    left, right, more = _unequal(left, right, _BRANCH)
    passages = [Counter(x for p in side for x in p.split(".")[1:]) for side in (left, right)]
    return min(1.0, 2 * (same + more + (passages[0] & passages[1]).total()) / total)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(doc_id, text: str, tree: str, following: str, next_tree: str) -> tuple:
    changed = edited(text, following)
    changed_tree = fingerprint(changed)
    digest = sha256(changed.encode()).hexdigest()
    return (doc_id, len(text), digest, tree, changed_tree, likeness(tree, changed_tree), likeness(tree, next_tree))


def _compare_run(batches):
    """Compare each row with the one after it; the first and last row come out as ``edge`` texts."""
    names = [c.split()[0] for c in _RESULT.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            doc_id, text = None if pd.isna(doc_id) else int(doc_id), text or ""
            tree = fingerprint(text)
            if last is None:
                rows.append((doc_id, *[None] * 6, "first", text))
            else:
                rows.append((*_compare(*last, text, tree), None, None))
            last = (doc_id, text, tree)
        out = pd.DataFrame(rows, columns=[*names, "edge", "text"])
        yield out.astype({"doc_id": "Int64", "n_chars": "Int64"})
    if last is not None:
        end = pd.DataFrame([(last[0], *[None] * 6, "last", last[1])], columns=[*names, "edge", "text"])
        yield end.astype({"doc_id": "Int64", "n_chars": "Int64"})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs(doc_id, text)``, its edited text, and compare neighbours.

    Rows go by descending id, null ids last and equal ids by text; the last is
    followed by the first. The texts are moved once, into ranges of ids, and
    each task compares the rows of its range as they stream by. Only the first
    and last text of every range are then brought together. Null texts count as
    empty; a single row follows itself; an empty table stays empty.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").asc_nulls_first()]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order[0])
    run = ranged.sortWithinPartitions(*order).mapInPandas(_compare_run, f"{_RESULT}, edge string, text string")
    # Hexadecimal digits carry four bits each; zstd, unlike the default, stores them in about that.
    run = store(run.withColumn("part", F.spark_partition_id()), "merkle", compression="zstd")
    inside = run.filter("edge IS NULL").drop("edge", "text", "part")
    edges = run.filter("edge IS NOT NULL").select("part", "edge", "doc_id", "text")
    firsts = edges.filter("edge = 'first'").select("part", F.col("text").alias("following"))
    # One row per range; the number of ranges is that of the shuffle's partitions.
    turn = Window.orderBy("part")
    parts = firsts.select("part").withColumn(
        "next", F.coalesce(F.lead("part").over(turn), F.min("part").over(Window.partitionBy()))
    )
    ends = edges.filter("edge = 'last'").join(parts, "part").join(
        firsts.withColumnRenamed("part", "next"), "next"
    )

    def compare_ends(batches):
        names = [c.split()[0] for c in _RESULT.split(", ")]
        for batch in batches:
            rows = [
                (None if pd.isna(i) else int(i), *_compare(None, text, fingerprint(text), after, fingerprint(after))[1:])
                for i, text, after in zip(batch["doc_id"].astype(object), batch["text"], batch["following"])
            ]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return inside.unionAll(ends.select("doc_id", "text", "following").mapInPandas(compare_ends, _RESULT))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of every document, of its edited text, and their likeness."""
    return compare_with_next(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
