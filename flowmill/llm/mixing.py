"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words. A source whose target is at least its size
is first taken whole as often as the target allows. The rest of the target is
drawn by an exponential race: every document gets the key -ln(u) / quality,
with u from a hash of the row, and documents are taken in order of their keys
until their words fill the rest.

Keys are first counted in bins, so only the bin in which a source's budget runs
out is sorted. The outcome of a source is one limit on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.llm.tables import free_name
from flowmill.session import cut_lineage, read_table

#: Words are counted here, and symbols lower the quality of a text.
_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>!"


def _draw(seed: int) -> Column:
    """Size of a text in words and its key in the race; only equal rows have equal keys."""
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(_WORD)).cast("bigint")
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    quality = 1 / (1 + symbols / F.greatest(size, F.lit(1)))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(2**53)
    return F.struct(size.alias("size"), (-F.log(uniform) / quality).alias("key"))


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: int) -> DataFrame:
    """``sizes`` (one row a source: source, source_size) with ``target``.

    Sources take the weights in code-point order of their names, null last, again
    and again. All sizes together are shared out by weight; a target stops at ``max_epochs`` times the
    size, and what is above is shared by the others in the same way.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    most = F.col("source_size") * float(max_epochs)
    ranked = ranked.withColumn("most", most).withColumn("fills_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    ranked = ranked.withColumn("level", level)
    open_level = F.first(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), ignorenulls=True).over(everything)
    return ranked.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "target")


def plan_mix(rows: DataFrame, weights: list[float], max_epochs: int = 3, rows_a_bin: int = 2000) -> DataFrame:
    """For each source of ``rows`` (source, size, key): size, target, whole epochs, and the largest key taken once more.

    Repeated rows share a key. Where the budget runs out among them, ``cut_key`` is their key and ``cut_share`` the
    share of them to take.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    plan = source_targets(sources.select("source", "source_size"), weights, max_epochs)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("bigint"))
    plan = cut_lineage(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
                       .join(sources.select(F.col("source").alias("name"), "rows"), F.col("source").eqNullSafe(F.col("name")))
                       .drop("name").coalesce(1), "mix-targets")
    names = plan.select(F.col("source").alias("name"), "rest", "rows")
    binned = rows.join(names, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "bin", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("rows") / rows_a_bin)))
    sums = binned.groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("bin")
    last = (sums.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .where("before < rest and rest <= before + words")
            .select(F.col("source").alias("last_source"), F.col("bin").alias("last_bin"), "before"))
    inside = binned.join(last, F.col("source").eqNullSafe(F.col("last_source")) & (F.col("bin") == F.col("last_bin")))
    copies = inside.groupBy("source", "before", "rest", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    start = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words")
    share = F.when(F.col("words") > 0, (F.col("rest") - start) / F.col("words")).otherwise((start <= F.col("rest")).cast("double"))
    share = F.when(F.col("copies") == 1, F.when(share >= 0.5, 1.0).otherwise(0.0)).otherwise(share)
    cut = F.when((F.col("share") > 0) & (F.col("share") < 1), F.struct("key", "share"))
    limits = (copies.withColumn("share", share).groupBy("source")
              .agg(F.max(F.when(F.col("share") >= 1, F.col("key"))).alias("taken"), F.min("key").alias("first"),
                   F.max(cut).alias("cut")))
    limit = F.coalesce("taken", F.col("first") - 1e-12 * F.col("first"))
    return plan.join(limits.select(F.col("source").alias("name"), limit.alias("limit"), "cut"),
                     F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("limit", F.lit(-1.0)).alias("limit"),
        F.col("cut.key").alias("cut_key"), F.col("cut.share").alias("cut_share"))


def mix_sources(docs: DataFrame, weights: list[float] = (5.0, 2.0, 1.0), seed: int = 17, with_text: bool = True) -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target and taken (words, repeats counted) of every row.

    Every row stays, also those of which nothing is taken. Null and empty texts
    have size 0, and an empty table gives an empty one. The result depends on the rows alone, not on their order or
    partitions; only which of several equal rows are taken depends on their places.
    """
    draw, name, goal = free_name(docs, "draw"), free_name(docs, "mix"), free_name(docs, "plan")
    drawn = docs.withColumn(draw, _draw(seed))
    if not with_text:
        drawn = cut_lineage(drawn.drop("text"), "mix-draws")
    plan = cut_lineage(plan_mix(cut_lineage(drawn.select("source", f"{draw}.*"), "mix-keys"), list(weights)).coalesce(1),
                       "mix-plan").select(F.struct("*").alias(goal))
    size, key, of = F.col(draw)["size"], F.col(draw)["key"], F.col(goal)
    # Multiples of the golden ratio fall evenly between 0 and 1, so any share of repeated rows is met closely.
    turn = F.pmod(F.monotonically_increasing_id() * F.lit(0.6180339887498949), F.lit(1.0))
    drawn = drawn.withColumn(draw, F.struct(size.alias("size"), key.alias("key"), turn.alias("turn")))
    more = (key <= of["limit"]) | F.coalesce((key == of["cut_key"]) & (F.col(draw)["turn"] < of["cut_share"]), F.lit(False))
    taken = F.struct(size.alias("size"), of["source_size"].alias("source_size"), of["target"].alias("target"),
                     (size * (of["epochs"] + more.cast("int"))).alias("taken"))
    return (drawn.join(plan, drawn["source"].eqNullSafe(of["source"]))
            .withColumn(name, taken).drop(draw, goal))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each row of ``documents`` the mix takes, with its source's size and target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, with_text=False).select("doc_id", "mix.*")
