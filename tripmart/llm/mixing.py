"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Every document gets a rate between 0 and 2, the
expected number of its copies: 2 / (1 + exp(-t * size / mean size)), the rates closest to one
copy each (in relative entropy, with copies bounded by 2) whose words add up to the target.
The tilt t of a source is the root of a smooth convex dual problem, found by Newton steps
that Spark aggregates over all sources at once. Rates depend only on source and size, so the
steps run on one row per source and size, not on documents.

Rates become whole copies by thresholds. A document gets the whole part of its rate, and one more
copy where a random number of its own, divided by the rest of the rate, stays under a threshold. Each
source has a threshold for every power of two in size, set from long documents to short ones, so that
shorter ones make up for what the longer ones left over. These few numbers per source are
all that copying needs: the texts themselves are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
# Steps in which thresholds are set.
STEPS = 4096
NEWTON_STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Target words per source from ``source, size``: ``source, source_no, source_size, target``.

    Sources by code point, null last, take the weights in turn and share ``total_share`` of all
    words. No target exceeds ``MAX_COPIES`` times its source; the rest is shared by weight among
    the others. So a target is the lesser of its bound and weight * level, with one level for all."""
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = Window.orderBy(F.col("bound") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, 0)
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    return (
        by_source.withColumn("source_no", number)
        .withColumn("weight", turn)
        .withColumn("bound", F.col("source_size") * float(MAX_COPIES))
        .withColumn("budget", F.sum("source_size").over(every) * total_share)
        .withColumn("others", F.sum("weight").over(every) - F.sum("weight").over(first))
        .withColumn("full", F.sum("bound").over(first) + F.col("others") * F.col("bound") / F.col("weight") <= F.col("budget"))
        .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("bound")).otherwise(0.0)).over(every))
        .withColumn("sharing", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("bound")).otherwise(F.col("weight") * F.col("left") / F.col("sharing")))
        .select("source", "source_no", "source_size", "source_docs", "target")
    )


def _rate(tilt: Column, size: Column) -> Column:
    return float(MAX_COPIES) / (1 + F.exp(-tilt * size))


def balance(classes: DataFrame, sources: DataFrame) -> DataFrame:
    """``source_no, tilt`` at which the rates of ``classes`` (``source_no, size, rows``) meet the targets.

    A Newton step that leaves the bracket of the root becomes a bisection. Sources whose target
    is their bound have no finite tilt and take every document ``MAX_COPIES`` times."""
    open_sources = sources.where("target > 0 AND target < source_size * %d" % MAX_COPIES)
    state = written(
        open_sources.select(
            "source_no", "target", (F.col("source_docs") / F.col("source_size")).alias("scale"),
            F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(1.0).alias("error"),
        ),
        "tilts",
    )
    for _ in range(NEWTON_STEPS):
        words = F.col("rows") * F.col("size")
        rate, size = _rate(F.col("tilt"), F.col("size") * F.col("scale")), F.col("size") * F.col("scale")
        sums = (
            classes.join(state, "source_no")
            .groupBy("source_no", "target", "scale", "tilt", "low", "high")
            .agg(F.sum(words * rate).alias("got"), F.sum(words * size * rate * (1 - rate / MAX_COPIES)).alias("slope"))
        )
        over = F.col("got") > F.col("target")
        reach = 1 + F.abs("tilt")
        newton = F.col("tilt") - F.greatest(-reach, F.least(reach, (F.col("got") - F.col("target")) / F.greatest("slope", F.lit(1e-300))))
        state = written(
            sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("error", F.abs(F.col("got") - F.col("target")) / F.col("target"))
            .withColumn("tilt", F.when(newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns),
            "tilts",
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < 1e-6:
            break
    return state.select("source_no", "tilt", "scale")


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, with the source, the number of words and a random number of each."""
    text = F.coalesce("text", F.lit(""))
    chance = F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 52)) / float(1 << 52)
    return docs.select(F.struct("*").alias("doc"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), chance.alias("chance"))


def _rated(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """``measured`` with the columns of its source's ``plan``, its ``rate``, the power of two of its size
    (``octave``) and the step at which it gets one more copy than the whole part of the rate."""
    rate = F.coalesce(_rate(F.col("tilt"), F.col("size") * F.col("scale")), F.when(F.col("target") > 0, float(MAX_COPIES)).otherwise(0.0))
    rated = measured.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    rated = rated.withColumn("rate", rate).withColumn("octave", F.length(F.bin("size")))
    rest = F.col("rate") - F.floor("rate")
    return rated.withColumn("step", F.when(rest > 0, F.floor(STEPS * F.col("chance") / (F.col("chance") + rest)).cast("int")).otherwise(STEPS))


def _copies() -> Column:
    """Whole copies of a row from ``_rated`` with the ``limits`` of its source; one without words stays once."""
    more = F.coalesce(F.col("step") < F.try_element_at("limits", "octave"), F.lit(False)).cast("long")
    return F.when(F.col("size") > 0, F.floor("rate") + more).otherwise(F.lit(1))


def _limits(rated: DataFrame) -> DataFrame:
    """``source_no, limits``: up to which step documents of each octave get one more copy.

    Each octave takes as many as fit into the words due to it and left over by the longer ones. A
    source has at most 64 octaves of ``STEPS`` steps, however many documents it has."""
    key = ["source_no", "target", "octave"]
    words = rated.where("size > 0").groupBy(*key, "step").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.floor("rate")).alias("whole"), F.sum(F.col("size") * F.col("rate")).alias("due")
    )
    upto = F.sum(F.when(F.col("step") < STEPS, F.col("words"))).over(Window.partitionBy(*key).orderBy("step"))
    steps = F.array_sort(F.collect_list(F.when(F.col("step") < STEPS, F.struct("upto", (F.col("step") + 1).alias("limit")))))
    octaves = words.withColumn("upto", upto).groupBy(*key).agg(F.sum("whole").alias("whole"), F.sum("due").alias("due"), steps.alias("steps"))
    row = F.struct((-F.col("octave")).alias("minus"), "whole", "due", "steps")
    sources = octaves.groupBy("source_no", "target").agg(F.array_sort(F.collect_list(row)).alias("octaves"), F.sum("due").alias("due"))

    def take(state: Column, octave: Column) -> Column:
        left = state["left"] + octave["due"] - octave["whole"]
        none = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).alias("limit"))
        last = F.coalesce(F.array_max(F.filter(octave["steps"], lambda step: step["upto"] <= left)), none)
        limit = F.struct((-octave["minus"]).alias("octave"), last["limit"].alias("limit"))
        return F.struct((left - last["upto"]).alias("left"), F.concat(state["limits"], F.array(limit)).alias("limits"))

    start = F.struct((F.col("target") - F.col("due")).alias("left"), F.array().cast("array<struct<octave:int,limit:int>>").alias("limits"))
    return sources.select("source_no", F.map_from_entries(F.aggregate("octaves", start, take)["limits"]).alias("limits"))


def copy_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """One row for each source of ``docs`` with all that decides how often its documents are taken."""
    measured = written(_measured(docs.select("doc_id", "text", "source")).drop("doc"), "sizes")
    sources = written(source_targets(measured, weights, total_share), "sources")
    numbered = measured.join(sources.select(F.col("source").alias("s"), "source_no"), F.col("source").eqNullSafe(F.col("s")))
    classes = written(numbered.groupBy("source_no", "size").agg(F.count("*").alias("rows")), "classes")
    plan = written(sources.join(balance(classes, sources), "source_no", "left"), "rates")
    return written(plan.join(_limits(_rated(measured, plan)), "source_no", "left"), "plan")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Copies of each row of ``docs`` (``doc_id, text, source``) that bring every source to its target.

    Returns ``doc_id, size, source_size, target, taken, copies, rate``: words of the text, of the
    source, wanted of the source, taken from the document, whole copies and the rate they round.
    A null text has no words; documents without words keep one copy and take nothing. Reruns choose
    the same documents, and rows equal in id, text and source get equally many copies."""
    rated = _rated(_measured(docs.select("doc_id", "text", "source")), copy_plan(docs, weights, total_share)).withColumn("copies", _copies())
    return rated.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, all columns as they were."""
    rated = _rated(_measured(docs), copy_plan(docs))
    return rated.select("doc", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 to 150% of the corpus."""
    return mix(read_table(spark, data_dir, "documents"))
