"""What each quality filter removes, alone and beside the others, in every order of application.

A document fails a set of filters; counting documents by that set is all that is read from the corpus. How
many documents a coalition of filters removes follows for each of the coalitions, and two coalitions
that differ in one filter say what it removes after the others. A filter's fair share of the removals (its Shapley
value) comes from the Hart-Mas-Colell potential, worked out from small coalitions to large ones: it is the
potential of all filters less that of all the others.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import materialize, read_table

COUNTED = ("documents", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, by letter: true where it fails.

    A: under 200 words. B: under half of the words distinct. C: over 2% capital letters. D: holds a symbol.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def copies_failure(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copied``: whether a row with a smaller ``doc_id`` has the same ``digest``.

    Only digests that occur more than once meet the rows again, each as one row, so a text that a great many
    documents share can be split over tasks. A null id is neither smaller nor larger than others.
    """
    shared = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(shared.select("digest", "first"), "digest", "left").withColumn(
        "copied", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)))


def _any_of(failed: Column, coalition: Column) -> Column:
    return failed.bitwiseAND(coalition) != 0


def audit(rows: DataFrame, filters: str) -> DataFrame:
    """One row for each part, order of ``filters`` (one letter each) and step, with what the step's filter removes.

    ``rows`` has ``part``, ``failed`` (a number whose bit k says whether the k-th filter fails), ``good`` and ``toxic``
    (0 or 1; null counts as 0). Counts are of documents of the part: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter, removed earlier), ``unique_fails`` (failing its filter only), ``good_lost``,
    ``toxic_lost``, and ``shapley``, the documents its filter removes summed over all orders.
    """
    size = len(filters)
    everyone, orders = 2 ** size - 1, factorial(size)
    count = F.struct(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                     F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    patterns = rows.groupBy("part", "failed").agg(count.alias("count")).groupBy("part").agg(
        F.collect_list(F.struct("failed", "count")).alias("patterns"), F.sum("count.documents").alias("documents"))

    def removed(what: str) -> Column:
        """By coalition, how many documents fail any of its filters."""
        return F.transform(F.sequence(F.lit(0), F.lit(everyone)), lambda coalition: F.aggregate(
            "patterns", F.lit(0).cast("long"), lambda total, p: total + F.when(
                _any_of(p["failed"], coalition), p["count"][what]).otherwise(0)))

    games = patterns.select("part", "documents", *[removed(what).alias(f"{what}_removed") for what in COUNTED])
    bits = F.array(*[F.lit(1 << k) for k in range(size)])
    waits = F.array(*[F.lit(factorial(max(k - 1, 0))) for k in range(size + 1)])

    def grown(potentials: Column, coalition: Column) -> Column:
        """Potentials times the factorial of the coalition's size, which keeps them whole numbers."""
        without = F.aggregate(bits, F.lit(0).cast("long"), lambda total, bit: total + F.when(
            _any_of(coalition, bit), F.get(potentials, coalition.bitwiseXOR(bit))).otherwise(0))
        own = F.get(F.col("documents_removed"), coalition) * F.get(waits, F.bit_count(coalition))
        return F.concat(potentials, F.array(own + without))

    potentials = F.aggregate(F.sequence(F.lit(1), F.lit(everyone)), F.array(F.lit(0).cast("long")), grown)
    names = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (games.withColumn("potentials", potentials).withColumn("filter_order", F.explode(names))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size)))))

    def bit(letter: Column) -> Column:
        return F.element_at(bits, F.instr(F.lit(filters), letter))

    letters = F.split("filter_order", "")
    before = F.aggregate(F.slice(letters, F.lit(1), F.col("step") - 1), F.lit(0), lambda seen, x: seen + bit(x))
    steps = steps.withColumn("own", bit(F.element_at(letters, F.col("step")))).withColumn("before", before)

    def lost(what: str) -> Column:
        values = F.col(f"{what}_removed")
        return F.get(values, F.col("before") + F.col("own")) - F.get(values, F.col("before"))

    values, others = F.col("documents_removed"), F.lit(everyone) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.get(values, F.col("before") + F.col("own"))).alias("kept"),
        lost("documents").alias("removed"), (F.get(values, F.col("own")) - lost("documents")).alias("redundant"),
        (F.get(values, F.lit(everyone)) - F.get(values, others)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(everyone)) - F.get("potentials", others) * (orders // factorial(size - 1))).alias("shapley"))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The audit of five filters over every document, by source: four on the text, and E, a copy of an earlier document.

    Null texts count as empty and null sources as the empty one. Documents without a label are neither good nor
    toxic; of several labels for one document the highest counts. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    failed = text_failures(text)
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed.values())), F.lit(0))
    rows = materialize(read_table(spark, root, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "filter-failures")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    whole = copies_failure(rows).join(labels, "doc_id", "left").withColumn(
        "failed", F.col("failed") + F.when(F.col("copied"), 1 << len(failed)).otherwise(0))
    return audit(whole, "".join(failed) + "E")
