"""Mixing of sources to target weights by systematic sampling, in DataFrame expressions only.

The expected copies of a source's documents are summed in order of size, largest first, one
random offset is added, and a document is emitted once per whole number its stretch of the
sum crosses. Expected copies are what is left of the target over what is left of the source,
so smaller documents make up for what larger ones took too much or too little.

The running sum needs no sort of a whole source: it is folded over size classes, shared out to
bins of each class, and rows are numbered within their bin only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint

#: Each size class of a source is dealt into this many bins.
SPREAD = 256


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(source: str, cycle: int = 3) -> Column:
    """Weights 1, 2, ..., ``cycle``, 1, ... over the sources in code point order, null last."""
    return (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % cycle + 1


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = 3) -> DataFrame:
    """Adds ``target`` to a table of one row per ``source`` with its ``source_size``.

    The total of all sizes is shared by weight, but no source gets more than ``max_copies``
    times its size; what it can't take is shared again by weight among the others. Sources
    reach that limit in the order of size per weight, so the final share per weight is found
    by one pass in that order. The table has one row per source, a list that people keep.
    """
    most = (F.col("source_size") * max_copies).cast("double")
    t = sizes.withColumn("_w", weight.cast("double")).withColumn("_most", most)
    order = Window.orderBy(F.col("_most") / F.col("_w"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum(F.col("source_size")).over(everything)
    t = t.withColumn("_share", (total - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / F.sum("_w").over(later))
    t = t.withColumn("_open", F.col("_most") > F.col("_share") * F.col("_w"))
    # The first source below its limit fixes the share per weight of all that follow.
    level = F.min(F.when(F.col("_open"), F.struct(F.col("_most") / F.col("_w"), F.col("_share")))).over(everything)["_share"]
    return t.withColumn("target", F.coalesce(F.least("_most", level * F.col("_w")), "_most")).drop("_w", "_most", "_share", "_open")


def class_copies(classes: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """``class`` and its ``all_copies`` for each source, from its size classes (about a hundred at most).

    ``classes`` has ``source``, ``target``, ``source_size``, ``class``, ``n`` and ``words``.
    """
    step = F.struct("class", "n", "words")
    folded = classes.groupBy("source", "target", "source_size").agg(F.sort_array(F.collect_list(step), asc=False).alias("steps"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    state = lambda taken, left, due, out: F.struct(taken.alias("taken"), left.alias("left"), due.alias("due"), out.alias("out"))
    start = state(
        F.lit(0.0), F.col("source_size").cast("double"), offset,
        F.transform(F.slice("steps", 1, 0), lambda c: F.struct(c["class"].alias("class"), c["n"].alias("all_copies"))),
    )

    def add(s: Column, c: Column) -> Column:
        rate = F.when(s["left"] > 0, F.greatest(F.lit(0.0), (F.col("target") - s["taken"]) / s["left"])).otherwise(1.0)
        due = s["due"] + c["n"] * F.least(rate, F.lit(float(max_copies)))
        copies = F.least(F.floor(due) - F.floor(s["due"]), c["n"] * max_copies)
        return state(
            s["taken"] + copies * c["words"] / c["n"], s["left"] - c["words"], due,
            F.concat(s["out"], F.array(F.struct(c["class"].alias("class"), copies.alias("all_copies")))),
        )

    made = F.aggregate("steps", start, add)["out"]
    return folded.select("source", "target", "source_size", F.inline(made))


def _crossed(place: str, size: str, copies: str, of: str, offset: str) -> Column:
    """Whole numbers crossed by ``size`` rows from ``place`` when ``of`` rows have ``copies`` in all."""
    until = lambda at: f"((cast({at} as decimal(19,0)) * cast({copies} as decimal(18,0)) + {offset}) div {of})"
    return F.expr(f"{until(f'({place} + {size})')} - {until(place)}")


def mix(docs: DataFrame, size: Column, source_col: str = "source", weight: Column | None = None, max_copies: int = 3, seed: int = 42) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``weight`` is an expression over a table of one row per ``source`` (default: 1, 2, 3,
    repeating in source order). No document gets more than ``max_copies`` copies. Documents
    without words may get copies but add nothing. Null is a source of its own. Results depend
    on the rows only, not on their order or partitions; rows alike in every column are
    interchangeable. Columns of ``docs`` with these four names are replaced.
    """
    row = docs.drop("size", "source_size", "target", "copies").withColumn("size", size)
    row = row.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in row.columns]))
    row = row.withColumns({
        "_s": F.col(f"`{source_col}`"),
        "_class": F.floor(4 * F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int"),
        "_part": F.pmod(F.col("_h"), F.lit(SPREAD)).cast("int"),
    })
    bins = checkpoint(
        row.groupBy(F.col("_s").alias("source"), F.col("_class").alias("class"), F.col("_part").alias("part"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    )
    classes = bins.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sizes = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, cycled_weights("source") if weight is None else weight, max_copies)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    classes = classes.join(targets, same(classes, targets)).select(classes["*"], "source_size", "target")
    shares = class_copies(classes, max_copies, seed)
    in_class = Window.partitionBy(bins["source"], bins["class"])
    bins = bins.join(shares, same(bins, shares) & (bins["class"] == shares["class"])).select(
        bins["source"].alias("_bs"), bins["class"].alias("_bc"), bins["part"].alias("_bp"), "n", "source_size", "target", "all_copies",
        (F.sum("n").over(in_class.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(in_class).alias("of"),
    )
    bins = bins.withColumn("_copies", _crossed("before", "n", "all_copies", "of", "(of div 2)")).withColumnRenamed("n", "_n")
    joined = row.join(
        bins.drop("all_copies", "before", "of"),
        row["_s"].eqNullSafe(bins["_bs"]) & (row["_class"] == bins["_bc"]) & (row["_part"] == bins["_bp"]),
    )
    place = F.row_number().over(Window.partitionBy("_bs", "_bc", "_bp").orderBy("size", "_h")) - 1
    return (
        joined.withColumn("_place", place.cast("long"))
        .withColumn("copies", _crossed("_place", "1", "_copies", "_n", f"pmod(xxhash64({seed}, _bs, _bc, _bp), _n)").cast("int"))
        .drop("_h", "_s", "_class", "_part", "_bs", "_bc", "_bp", "_n", "_copies", "_place")
    )


def emit(mixed: DataFrame) -> DataFrame:
    """Each document as often as it has ``copies``."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
