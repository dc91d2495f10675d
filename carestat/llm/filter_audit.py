"""How quality filters interact: what each one removes, in every order they could run in.

Each document is judged once against all filters. The verdicts are kept as a bit
mask, and documents are counted per mask and part of the corpus, so what follows
works on a few dozen counts per part however many documents there are. A recursive
query then extends every order by each filter it does not hold yet, and adds up
the masks to what that step keeps and removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.storage import stored

#: Filters by letter. The last one, repeated texts, depends on the other documents.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
STEP = "step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long"


def failed_rules(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: under 50 words. B: distinct words under 65% of all. C: over 5% ASCII
    capitals. D: one of ``#$%&*|``. Words end at ASCII white space.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    rules = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents per source and set of failed filters.

    A document repeats another if one with a smaller id has the same text. So all
    rows are counted as repeats first, and then those that come first of their text
    are moved over: a text that fills a third of the corpus shrinks to one row per
    source on its way, and no document is joined back to its copies.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_rules(text).alias("mask"), F.sha2(text, 256).alias("same")
    )
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    seen = stored(
        judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
        .groupBy("doc_id", "part", "mask", "same", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    )
    first = (
        seen.groupBy("same", "part", F.col("doc_id").isNull())
        .agg(F.min(F.struct("doc_id", "mask", "good", "toxic", "n")).alias("row")).select("same", "part", "row.*")
        .withColumn("smallest", F.min("doc_id").over(Window.partitionBy("same")))
        .where("doc_id is null or doc_id = smallest")
    )
    counts = seen.select("part", F.col("mask").bitwiseOR(REPEATED).alias("mask"), "good", "toxic", "n").unionByName(
        first.select("part", F.explode(F.array(
            F.struct(F.col("mask").bitwiseOR(REPEATED).alias("mask"), (-F.col("n")).alias("n")), F.struct("mask", "n"),
        )).alias("moved"), "good", "toxic").select("part", "moved.*", "good", "toxic")
    )
    return counts.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    ).where("n > 0")


def _count(what: str, condition: str) -> str:
    return f"aggregate(cells, 0L, (total, c) -> total + if({condition}, c.{what}, 0L))"


#: ``applied`` holds the bits of the filters that ran before; ``bit`` is the one that runs in this step.
_ORDERS = f"""
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<{STEP.replace(' ', ':').replace(',:', ',')}>>) FROM {{cells}}
  UNION ALL
  SELECT part, concat(filter_order, filter), applied | bit, concat(steps, array(named_struct(
    'step', size(steps) + 1, 'filter', filter,
    'kept', {_count('n', 'c.mask & (applied | bit) = 0')},
    'removed', {_count('n', 'c.mask & bit != 0 AND c.mask & applied = 0')},
    'redundant', {_count('n', 'c.mask & bit != 0 AND c.mask & applied != 0')},
    'unique_fails', {_count('n', 'c.mask = bit')},
    'good_lost', {_count('good', 'c.mask & bit != 0 AND c.mask & applied = 0')},
    'toxic_lost', {_count('toxic', 'c.mask & bit != 0 AND c.mask & applied = 0')})))
  FROM (
    SELECT o.*, c.cells, filter, shiftleft(1, place) AS bit
    FROM orders o JOIN {{cells}} c ON c.part = o.part
    LATERAL VIEW posexplode(split('{FILTERS}', '')) f AS place, filter
  ) WHERE applied & bit = 0
)
SELECT part, filter_order, inline(steps) FROM orders WHERE size(steps) = {len(FILTERS)}
"""


def filter_orders(cells: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, from the counts of ``mask_cells``.

    ``kept``: documents left after the step. ``removed``: taken out by it.
    ``redundant``: failing its filter, but gone before. ``unique_fails``: failing
    no other filter. ``good_lost`` and ``toxic_lost``: labelled ones among the
    removed. ``shapley``: what the step's filter removes, summed over all orders.
    """
    spark = cells.sparkSession
    per_part = stored(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # rows follow the number of parts, which has no bound
    try:
        steps = stored(spark.sql(_ORDERS, cells=per_part))
    finally:
        spark.conf.set(limit, before)
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes from each source in each of the 120 orders; see ``filter_orders``.

    Reads ``doc_id, text, source`` and the labels' ``doc_id, quality, toxic``; other
    columns are ignored. A null text counts as empty, a null source as ''. Repeated
    rows count as often as they occur and do not repeat each other; a row without id
    repeats nothing. A document without labels is neither good nor toxic, and one
    with several is what any of them says. No documents give no rows.
    """
    return filter_orders(mask_cells(docs, labels))
