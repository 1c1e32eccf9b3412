"""Mixing sources to target weights: entropy-balanced document rates, rounded into whole copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.session import checked_broadcast, materialize

BINS = 1024
SIZE_STEP = 4
TOLERANCE = 1e-9
NEWTON_STEPS = 200


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources (place, size)`` with a ``target``: weighted shares of ``share`` times all sizes.

    No target exceeds ``most`` times its source's size. What lies above is
    shared among the others by weight, until none is above. Only totals
    reach the driver, whatever the number of sources.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sources.select("*", weight.alias("weight"), (F.col("size") * float(most)).alias("limit"))
    total = share * (rows.agg(F.sum("size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = F.col("limit") < F.col("weight") * level
        row = rows.agg(
            F.count_if(above), F.sum(F.when(above, F.col("limit")).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (total - row[1]) / row[2])
    return rows.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight", "limit")


def balanced_rates(groups: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """The tilt of each source that lets its documents meet the source's target.

    ``groups (place, prior, size)`` sums up documents with equal priors. The
    rate of a document is its prior, tilted exponentially by its source's
    multiplier and held below ``most``: of all rates that meet the target,
    these lose the least entropy per word against the priors. Newton steps
    on the convex dual find all multipliers at once; each step is one
    grouped sum. Targets that no rates can meet raise an error.
    """
    room = F.greatest(F.col("size") * float(most) - F.col("target"), F.col("size") * TOLERANCE)
    state = materialize(targets.select("place", "size", "target", F.log(F.greatest("target", F.lit(TOLERANCE)) / room).alias("tilt")).where("size > 0"))
    for _ in range(NEWTON_STEPS):
        rate = tilted(F.col("prior"), F.col("tilt"), most)
        sums = groups.select("place", "prior", F.col("size").alias("part")).join(state, "place").groupBy("place", "size", "target", "tilt").agg(
            F.sum(F.col("part") * rate).alias("reached"), F.sum(F.col("part") * rate * (1 - rate / most)).alias("slope")
        )
        gap = F.col("target") - F.col("reached")
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.greatest("slope", F.col("size") * TOLERANCE)))
        off = F.abs(gap) > 1e-6 * F.col("size")
        state = materialize(sums.select("place", "size", "target", F.when(off, F.col("tilt") + step).otherwise(F.col("tilt")).alias("tilt"), off.alias("off")))
        if state.where("off").isEmpty():
            return state.select("place", "tilt")
    raise RuntimeError(f"the rates of some sources do not meet their targets after {NEWTON_STEPS} steps")


def tilted(prior: Column, tilt: Column, most: float) -> Column:
    """The rate, between 0 and ``most``, of a document with this prior under this multiplier."""
    odds = prior / (most - prior) * (most - 1)
    return most / (1 + F.exp(-tilt) / odds)


def order_bin(order: Column) -> Column:
    """Bins that follow ``order`` and stay small beyond 1 too, where rows thin out with the logarithm."""
    return F.floor(F.when(order < 1, order).otherwise(1 + F.log2(order)) * BINS).cast("int")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
    source: str = "source", text: str = "text", key: str = "doc_id", prior: str | None = None,
) -> DataFrame:
    """How many copies of each document a mix takes so that every source meets its target size.

    The size of a document is its number of words between ASCII white space;
    a null text has none. Sources take ``weights`` in turn, in order of code
    points with null last; see ``source_targets`` for the targets. ``prior``
    names a column of positive rates below ``most`` that documents should
    keep to where possible; without it all start alike.

    Rates become whole copies, at most ``most`` of them. The copies beyond
    the whole part of a rate go to documents in order of a hash, from the
    largest size class down; each class makes up for what the one above it
    missed. A source so misses its target by half of its largest document at
    most, and by a few words where it has enough small ones. Reruns give the
    same copies.

    Returns the columns of ``docs`` except the text, with ``size``,
    ``source_size``, ``target``, ``rate`` and ``copies``, one row per row.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    start = F.lit(1.0) if prior is None else F.col(prior).cast("double")
    chance = (F.pmod(F.xxhash64(key, F.xxhash64(text)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    kept = [F.col(name) for name in docs.columns if name not in {text, "size", "source_size", "target", "rate", "copies"}]
    sized = materialize(docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), size.alias("size"), start.alias("prior"), chance.alias("chance")))

    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    places = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    targets = materialize(source_targets(places, weights, share, most)).withColumnRenamed("size", "source_size")
    named = sized.withColumnRenamed("source", "from").join(targets, F.col("from").eqNullSafe(F.col("source"))).drop("from", "source")
    tilts = balanced_rates(
        named.groupBy("place", "prior").agg(F.sum("size").alias("size")), targets.withColumnRenamed("source_size", "size"), most
    )
    rated = named.join(tilts, "place", "left").withColumn("rate", F.coalesce(tilted(F.col("prior"), F.col("tilt"), most), F.lit(0.0)))
    whole = F.floor(F.col("rate") + 1e-5)
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    level = F.floor(F.log(float(SIZE_STEP), F.greatest("size", F.lit(1)))).cast("int")
    order = F.col("chance") / F.greatest("part", F.lit(1e-12))
    rows = rated.withColumns({"whole": whole, "part": part, "level": level})
    rows = materialize(rows.withColumns({"order": order, "bin": order_bin(order)}))
    return _rounded(rows).select(
        "row.*", "size", "source_size", "target", "rate", F.least(F.col("whole") + F.col("extra"), F.lit(most)).cast("bigint").alias("copies")
    )


def _rounded(rows: DataFrame) -> DataFrame:
    """``rows`` with ``extra``, 1 for those that get one more copy.

    Words are summed up along ``order`` in two steps, over bins and inside a
    bin, so that no task holds a whole source. Rows with a whole rate have no
    part in this.
    """
    settled, rows = rows.where("part = 0"), rows.where("part > 0")
    bins = rows.groupBy("place", "level", "bin").agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("part")).alias("wanted"))
    before = F.sum("words").over(Window.partitionBy("place", "level").orderBy("bin")) - F.col("words")
    starts = bins.select("place", "level", "bin", before.alias("before"))
    inside = Window.partitionBy("place", "level", "bin").orderBy("order", "chance").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(starts, ["place", "level", "bin"], "left").withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
    summed = materialize(summed)
    wanted = materialize(bins.groupBy("place", "level").agg(F.sum("wanted").alias("wanted")))
    limits = wanted.where("false").select("place", "level", F.col("wanted").alias("limit"))
    owed = rows.select("place").distinct().withColumn("owed", F.lit(0.0))
    for level in sorted((row.level for row in wanted.select("level").distinct().collect()), reverse=True):
        here = wanted.where(F.col("level") == level).drop("level")
        limit = owed.join(here, "place", "left").select("place", "owed", (F.col("owed") + F.coalesce("wanted", F.lit(0.0))).alias("limit"))
        taken = summed.where(F.col("level") == level).join(checked_broadcast(limit), "place").where("middle <= limit")
        sums = taken.groupBy("place").agg(F.sum("size").alias("taken"))
        owed = limit.join(sums, "place", "left").select("place", "limit", (F.col("limit") - F.coalesce("taken", F.lit(0))).alias("owed"))
        owed = materialize(owed)
        limits = limits.unionByName(owed.select("place", F.lit(level).alias("level"), "limit"))
        owed = owed.drop("limit")
    extra = F.coalesce(F.col("middle") <= F.col("limit"), F.lit(False)).cast("int")
    rounded = summed.join(limits, ["place", "level"], "left").withColumn("extra", extra)
    return rounded.unionByName(settled.withColumn("extra", F.lit(0)), allowMissingColumns=True)
