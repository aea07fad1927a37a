"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of the
lower-cased text; the strongest response of each filter in a window feeds a
softmax over the languages. The network is trained here, in numpy, on a bounded
sample of labelled windows, and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.llm.common import store, training_rows

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width

def windows(text: str) -> np.ndarray:
    """All fixed-length byte windows of a text; the last one ends with it or with spaces."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    if len(data) <= WINDOW:
        return np.pad(data, (0, WINDOW - len(data)), constant_values=32)[None]
    whole = len(data) // WINDOW * WINDOW
    cut = data[:whole].reshape(-1, WINDOW)
    return cut if whole == len(data) else np.vstack([cut, data[-WINDOW:]])


class ByteNetwork:
    """Filters as one table of byte weights per filter position, and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def _responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """(window, place, filter) responses, width by width."""
        for table in self.tables:
            n = WINDOW - len(table) + 1
            out = np.take(table[0], x[:, :n], axis=0)
            for j in range(1, len(table)):
                out += np.take(table[j], x[:, j : j + n], axis=0)
            yield out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def _paired(self) -> list[list[np.ndarray]]:
        """The filters as tables over byte pairs, which halves the look-ups; made once per worker."""
        if not hasattr(self, "_pairs"):
            double = lambda t: [(a[:, None] + b).reshape(-1, FILTERS) for a, b in zip(t[::2], t[1::2])]
            self._pairs = [double(t) + ([t[-1]] if len(t) % 2 else []) for t in self.tables]
        return self._pairs

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = []
        for at in range(0, len(x), 64):
            block = x[at : at + 64]
            pairs = block[:, :-1].astype(np.int32) << 8 | block[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, self._paired()):
                n = WINDOW - width + 1
                sums = np.take(tables[0], pairs[:, :n], axis=0)
                for k, table in enumerate(tables[1:], 1):
                    source = pairs if len(table) > 256 else block
                    sums += np.take(table, source[:, 2 * k : 2 * k + n], axis=0)
                pooled.append(sums.max(axis=1))
            out.append(self._softmax(np.hstack(pooled)))
        return np.vstack(out)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, rate: float = 0.003, seed: int = 0) -> None:
        """Minimise cross-entropy with Adam; only each filter's strongest place gets a gradient."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.bias, self.dense, self.offset]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 64):
                b = order[at : at + 64]
                places, pooled = [], []
                for r in self._responses(x[b]):
                    places.append(r.argmax(axis=1))
                    pooled.append(np.take_along_axis(r, places[-1][:, None], axis=1)[:, 0])
                pooled = np.hstack(pooled)
                error = self._softmax(pooled)
                error[np.arange(len(b)), y[b]] -= 1
                error /= len(b)
                active = np.maximum(pooled + self.bias, 0)
                back = (error @ self.dense.T) * (active > 0)
                slopes = []
                for k, (table, place) in enumerate(zip(self.tables, places)):
                    slope = np.zeros_like(table)
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        byte = np.take_along_axis(x[b], place + j, axis=1)
                        np.add.at(slope[j], (byte, np.arange(FILTERS)), part)
                    slopes.append(slope)
                slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, s in zip(weights, slopes, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _sample_windows(batches):
    """Up to four windows of each text, evenly spaced."""
    for batch in batches:
        rows = []
        for draw, lang, text in zip(batch["draw"], batch["lang"], batch["text"]):
            cut = windows(text)
            rows += [(draw, lang, cut[i].tobytes()) for i in range(0, len(cut), -(-len(cut) // 4))]
        yield pd.DataFrame(rows, columns=["draw", "lang", "window"])


def train_network(labelled: DataFrame, rows: int = 6000) -> ByteNetwork | None:
    """A network trained on about ``rows`` different texts of ``labelled(lang, text)``, as many of each language.

    The sample is drawn by a hash of the text, so reruns agree, and copies count
    once. Rows without language or letters are left out; without any row there is no
    network.
    """
    labelled = labelled.select("lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Written first: with its size known, the texts need not be moved to meet it.
    different = labelled.select("lang", "draw").distinct()
    counts = store(different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    each = rows / max(1, counts.count())
    drawn = labelled.join(counts, "lang").filter(F.col("draw") * F.col("n") < each).dropDuplicates(["lang", "draw"])
    sample = drawn.select("draw", "lang", "text").mapInPandas(_sample_windows, "draw double, lang string, window binary")
    sample = sample.toPandas().sort_values(["draw", "window"])
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    network = ByteNetwork(languages)
    x = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    network.train(x, np.searchsorted(languages, sample["lang"].to_numpy(str)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    The score is the mean probability of the language over all windows of the
    text. Null texts and texts without a letter are ``und`` with score 0, as is
    everything without a network. Nothing but the text is looked at. Input
    columns with the name of an added one are replaced.
    """

    @F.pandas_udf(T.StructType().add("lang_pred", "string").add("score", "double"))
    def predict(texts: pd.Series) -> pd.DataFrame:
        out: list[tuple[str, float]] = [("und", 0.0)] * len(texts)
        if network is None:
            return pd.DataFrame(out, columns=["lang_pred", "score"])
        held, rows, ends = [], [], []

        def flush():
            sums = np.add.reduceat(network.predict(np.vstack(held)), [0, *np.cumsum(ends)[:-1]], axis=0)
            for i, p in zip(rows, sums / np.array(ends)[:, None]):
                out[i] = (network.languages[int(p.argmax())], min(1.0, float(p.max())))
            held.clear(), rows.clear(), ends.clear()

        for i, value in enumerate(texts):
            if value and any(map(str.isalpha, value)):
                held.append(windows(value))
                rows.append(i)
                ends.append(len(held[-1]))
                if sum(ends) > 2000:
                    flush()
        if rows:
            flush()
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    keep = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    made = docs.select(*keep, predict(F.col(text)).alias("_language_"))
    return made.select(*keep, "_language_.lang_pred", "_language_.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out, training = training_rows(F.col("doc_id"), 5, 0)
    network = train_network(docs.filter(training))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")
