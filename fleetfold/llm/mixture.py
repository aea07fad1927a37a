"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. From it follows how many copies to expect
of each document, more of those that repeat themselves less. Whole copies are
certain. What is left is each document's chance of one more copy, and a sample of
fixed size is drawn with these unequal chances: documents are ranked by the odds of a
random number divided by the odds of their chance, and the lowest ranks are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfold.llm.common import packed, store

MOST_COPIES = 3
BLOCK_ROWS = 500  # documents of a source and size class whose order one task sorts
TASK_ROWS = 5_000  # documents that a task returns, so that later steps get them in even parts
STEPS = 16  # preferences are rounded to this part of 1

_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size, ...)``, one row per source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``most`` times its
    source's size; the excess is shared anew by weight. The uncapped targets
    then are one common multiple of their weights, and sources reach their cap
    in the order of cap by weight, so running sums over the source table find
    that multiple directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("w", F.array(*[F.lit(float(w)) for w in weights])[turn])
    rows = rows.withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    reach = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before, after = reach.rowsBetween(Window.unboundedPreceding, -1), reach.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn(
        "multiple",
        (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("w").over(after),
    )
    # The first source whose cap is not reached sets the multiple for all after it.
    free = F.min(F.when(F.col("multiple") * F.col("w") <= F.col("cap"), F.struct(F.col("cap") / F.col("w"), "multiple")))
    rows = rows.withColumn("multiple", free.over(whole)["multiple"])
    target = F.least("cap", F.coalesce(F.col("multiple") * F.col("w"), F.col("cap")))
    return rows.withColumn("target", target).drop("w", "cap", "multiple")


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def expected_copies(narrow: DataFrame, targets: DataFrame) -> DataFrame:
    """``s, p, expected``: the expected copies of a source's documents of each preference.

    They are in proportion to the preference, at most ``MOST_COPIES``, and make up the
    target. The highest preferences reach that limit first, so running sums over a
    source's few preferences find the common factor.
    """
    levels = narrow.groupBy("source", "liked").agg(F.sum("size").alias("words"))
    levels = levels.join(targets.select(F.col("source").alias("s"), "target"), _same("source", "s"))
    order = Window.partitionBy("s").orderBy(F.desc("liked"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    capped = MOST_COPIES * F.coalesce(F.sum("words").over(before), F.lit(0))
    factor = F.try_divide(F.col("target") - capped, F.sum(F.col("liked") * F.col("words")).over(after))
    levels = levels.withColumn("factor", factor)
    # The first preference that stays below the limit sets the factor for all after it.
    fits = F.when(F.col("factor") * F.col("liked") <= MOST_COPIES, F.struct(-F.col("liked"), "factor"))
    factor = F.min(fits).over(Window.partitionBy("s"))["factor"]
    expected = F.least(F.lit(float(MOST_COPIES)), F.coalesce(factor * F.col("liked"), F.lit(float(MOST_COPIES))))
    return levels.select("s", F.col("liked").alias("p"), F.when(F.col("target") > 0, expected).otherwise(0.0).alias("expected"))


def sample_sizes(drawn: DataFrame, seed: int) -> DataFrame:
    """``s, c, taken, members, mean_chance``: how many documents of each source and size class get one more copy.

    A class's expected words are divided by its mean size and rounded up or down at random,
    so that small classes get their share. What rounding leaves over goes to the next
    smaller class, so that the words of a source come out near its target.
    """
    classes = drawn.where("chance > 0").groupBy("source", "class").agg(
        F.sum(F.col("chance") * F.col("size")).alias("words"),
        F.sum("chance").alias("documents"),
        F.avg("size").alias("mean"),
        F.count(F.lit(1)).alias("members"),
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "source", "class"), F.lit(1 << 20)) / (1 << 20)
    # A source has at most a few dozen classes.
    listed = classes.groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("class", "words", "documents", "mean", "members", draw.alias("draw"))))).alias("classes")
    )
    taken = """aggregate(classes,
        named_struct('over', 0D, 'taken', CAST(array() AS array<struct<c: int, taken: bigint, members: bigint, mean_chance: double>>)),
        (done, x) -> transform(
            array(greatest(0L, least(x.members, floor(IF(x.mean > 0, (x.words + done.over) / x.mean, x.documents) + x.draw)))),
            n -> named_struct(
                'over', done.over + x.words - n * x.mean,
                'taken', concat(done.taken, array(named_struct('c', x.class, 'taken', CAST(n AS bigint), 'members', x.members,
                    'mean_chance', x.documents / x.members)))
            ))[0],
        done -> done.taken)"""
    return listed.select(F.col("source").alias("s"), F.expr(f"inline({taken})"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    preference: str | None = None,
    seed: int = 7,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``expected`` and ``copies`` to every row of ``docs``.

    ``size`` is the number of words. The ``expected`` copies of a document are in
    proportion to its preference: the number in the column ``preference`` (rounded to
    sixteenths; null or negative: 0), or else one half plus the share of different words
    in the text, so a text that repeats itself is taken less often. No document has
    more than three copies. The whole part of ``expected`` is certain, the rest is its
    chance of one more copy; each source and size class has a fixed number of these.

    The order is cut into blocks by rank, and only the block in which a sample ends is
    sorted, so no task sorts a whole source. Null texts have size 0; the null source is
    one source; repeated rows are drawn next to each other; reruns agree. Input columns
    with the name of an added one are replaced.
    """
    added = ["size", "source_size", "target", "expected", "copies"]
    keep = [c for c in docs.columns if c.lower() not in added]
    if not keep_text:
        keep.remove(text)
    words = F.coalesce(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)), F.array().cast("array<string>"))
    if preference:
        liked = F.coalesce(F.col(preference).cast("double"), F.lit(0.0))
    else:
        liked = 0.5 + F.coalesce(F.try_divide(F.size(F.array_distinct("_words")), F.size("_words")), F.lit(0.0))
    rows = docs.withColumn("_words", words).select(
        packed(keep),
        F.col(source).alias("source"),
        F.col(doc_id).alias("id"),
        F.size("_words").cast("long").alias("size"),
        (F.round(F.greatest(liked, F.lit(0.0)) * STEPS) / STEPS).alias("liked"),
        F.monotonically_increasing_id().alias("_row"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_draw"),
    )
    rows = store(rows, "sizes")
    narrow = rows.drop("_in")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sizes, weights), "targets")
    chances = store(expected_copies(narrow, targets), "chances")
    drawn = narrow.join(chances, _same("source", "s") & (F.col("liked") == F.col("p"))).drop("s", "p")
    drawn = drawn.withColumn("sure", F.floor("expected")).withColumn("chance", F.col("expected") - F.col("sure"))
    drawn = drawn.withColumn("class", F.coalesce(F.floor(2 * F.log2(F.col("size"))), F.lit(-1)).cast("int"))
    wanted = store(sample_sizes(drawn, seed), "samples")
    u = (F.shiftrightunsigned("_draw", 11) + 0.5) / float(1 << 53)
    rank = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    drawn = drawn.withColumn("rank", F.when(F.col("chance") > 0, rank))
    drawn = drawn.join(wanted, _same("source", "s") & (F.col("class") == F.col("c")), "left").drop("s", "c")
    # With equal chances this is the random number itself, so equal steps of it cut a class into even blocks.
    odds = F.col("rank") * F.col("mean_chance") / (1 - F.col("mean_chance"))
    block = F.floor(odds / (1 + odds) * F.ceil(F.col("members") / BLOCK_ROWS))
    drawn = store(drawn.withColumn("block", block), "drawn")
    blocks = drawn.where("rank IS NOT NULL").groupBy("source", "class", "block").agg(
        F.count(F.lit(1)).alias("documents"), F.first("taken").alias("taken")
    )
    inside = Window.partitionBy("source", "class").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_places = F.col("taken") - F.coalesce(F.sum("documents").over(inside), F.lit(0))
    blocks = store(
        blocks.select(F.col("source").alias("s"), F.col("class").alias("c"), F.col("block").alias("b"), "documents", open_places.alias("open")),
        "blocks",
    )
    placed = drawn.join(blocks, _same("source", "s") & (F.col("class") == F.col("c")) & (F.col("block") == F.col("b")), "left")
    ends_here = F.coalesce((F.col("open") > 0) & (F.col("open") < F.col("documents")), F.lit(False))
    order = Window.partitionBy("source", "class", "block").orderBy("rank", "id", "_row")
    last = placed.where(ends_here).withColumn("more", F.row_number().over(order) <= F.col("open"))
    rest = placed.where(~ends_here).withColumn("more", F.coalesce(F.col("open") > 0, F.lit(False)))
    columns = ["_row", "expected", (F.col("sure") + F.col("more").cast("long")).alias("copies")]
    copies = last.select(*columns).unionAll(rest.select(*columns))
    goal = targets.select(F.col("source").alias("_s"), "source_size", "target")
    return (
        rows.select("_in", "_row", "source", F.col("size").alias("_size"))
        .repartition(rows.count() // TASK_ROWS + 1, "_row")
        .join(copies, "_row")
        .join(goal, _same("source", "_s"))
        .select("_in.*", F.col("_size").alias("size"), "source_size", "target", "expected", "copies")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs, [1, 2, 3], keep_text=False)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
