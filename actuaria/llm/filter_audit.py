"""How document filters interact: what each removes, in every order in which they could run.

Documents are first counted by the set of filters that they fail, so at most 32 cells are left for each
part of the corpus.  Each cell is then folded over all orders of the filters, and the folds are added up.
"""

from __future__ import annotations

import string
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILTERS = "ABCDE"
BITS = [1 << bit for bit in range(len(FILTERS))]
ORDERS = tuple("".join(p) for p in permutations(FILTERS))
CAPITALS, SIGNS = string.ascii_uppercase.encode(), b"#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


@F.arrow_udf(T.IntegerType())
def text_failures(texts: pa.Array) -> pa.Array:
    """Which of the filters A to D a text (as UTF-8 bytes) fails, as bits from 1 to 8.

    A: under 50 words.  B: less than 65 percent of the words are distinct.  C: over 5 percent of the code
    points are A-Z.  D: holds one of `#$%&*|`.  Words stand between ASCII white space.
    """
    masks = []
    for text in texts:
        text = text.as_py()
        words = text.split()
        capitals = len(text) - len(text.translate(None, CAPITALS))
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text.decode()),
                 len(text.translate(None, SIGNS)) < len(text))
        masks.append(sum(bit for bit, fail in zip(BITS, fails, strict=False) if fail))
    return pa.array(masks, pa.int32())


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents counted by part and failed filters: part, mask, docs, good and toxic.

    E, the highest bit, is failed by each text that a smaller doc_id has too, anywhere in the table.  Copies
    agree in the other filters, so they are counted together before their smallest id is looked up.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.sha2(text, 256).alias("text_hash"), text_failures(text.cast("binary")).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    # Rows that share an id are counted as one first, so that `first` tells how many rows the smallest id has.
    ids = (rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
           .groupBy("doc_id", "part", "text_hash", "mask", "good", "toxic").agg(F.count("*").alias("rows")))
    copies = ids.groupBy("text_hash", "part", "mask", "good", "toxic").agg(
        F.sum("rows").alias("rows"), F.min(F.struct("doc_id", "rows")).alias("first"))
    copies = copies.withColumn("least", F.min("first.doc_id").over(Window.partitionBy("text_hash")))
    firsts = F.when(F.col("first.doc_id").eqNullSafe(F.col("least")), F.col("first.rows")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("mask"), firsts.alias("rows")),
                              F.struct((F.col("mask") + 16).alias("mask"), (F.col("rows") - firsts).alias("rows"))))
    return (copies.select("part", "good", "toxic", split.alias("cell")).where("cell.rows > 0")
            .groupBy("part", "cell.mask").agg(F.sum("cell.rows").alias("docs"), F.sum(F.expr("cell.rows * good")).alias("good"),
                                              F.sum(F.expr("cell.rows * toxic")).alias("toxic")))


def _folded(orders: Column) -> Column:
    """A cell's counts at each step of each order: the first filter that its documents fail removes them."""
    none = F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        fails, here = F.col("mask").bitwiseAND(bit) > 0, F.col("docs")
        removes = fails & ~state["gone"]
        counts = F.struct(
            bit.alias("filter"),
            F.when(fails | state["gone"], none).otherwise(here).alias("kept"),
            F.when(removes, here).otherwise(none).alias("removed"),
            F.when(fails & state["gone"], here).otherwise(none).alias("redundant"),
            F.when(F.col("mask") == bit, here).otherwise(none).alias("unique_fails"),
            F.when(removes, F.col("good")).otherwise(none).alias("good_lost"),
            F.when(removes, F.col("toxic")).otherwise(none).alias("toxic_lost"))
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    empty = F.expr("cast(array() as array<struct<filter:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>)")
    start = F.struct(F.lit(False).alias("gone"), empty.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes in each part of the corpus, at every step of all 120 orders.

    Returns part, filter_order, step (1 to 5) and counts of documents: kept after the step, removed by it,
    redundant (fail its filter but were removed earlier), unique_fails (fail its filter only), good_lost and
    toxic_lost (removed here and labelled so), shapley (removed by its filter over all orders together).
    Null texts count as empty, a null part as an empty string.  Rows that share a doc_id are no copies of each
    other.  A document with several labels has each of them.  No documents give no rows.
    """
    orders = F.lit([[BITS[FILTERS.index(letter)] for letter in order] for order in ORDERS])
    added = lambda a, b: F.struct(a["filter"].alias("filter"), *((a[c] + b[c]).alias(c) for c in COUNTS))
    cells = failure_cells(docs, labels, part).select("part", _folded(orders).alias("steps"))
    merged = cells.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.aggregate(
        F.slice("cells", 2, F.size("cells")), F.col("cells")[0], lambda a, b: F.zip_with(a, b, added)).alias("steps"))
    removed = lambda bit: F.aggregate("steps", F.lit(0).cast("long"), lambda total, s: total + F.when(s["filter"] == bit, s["removed"]).otherwise(0))
    merged = merged.withColumn("shapley", F.array(*(removed(bit) for bit in BITS)))
    rows = merged.select("part", "shapley", F.posexplode("steps").alias("at", "s"))
    return rows.select("part", F.lit(list(ORDERS))[F.floor(F.col("at") / len(FILTERS)).cast("int")].alias("filter_order"),
                       (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), *(F.col(f"s.{c}").alias(c) for c in COUNTS),
                       F.element_at("shapley", F.array_position(F.lit(BITS), F.col("s.filter")).cast("int")).alias("shapley"))
