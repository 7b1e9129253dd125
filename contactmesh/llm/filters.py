"""How document filters interact, over every order of applying them.

A filter's worth depends on what the filters before it have removed already. The
audit therefore reads the texts once, to learn which filters each document
fails, and adds documents up into cells: one for each part of the corpus and
each combination of failed filters. Everything after that works on the cells,
of which a part has at most two to the power of the number of filters.

A recursive query then enumerates the orders. It starts with the empty prefix,
extends each prefix by every letter not yet used, joins the cells and carries
the filters applied so far as bits, so each level of the recursion gives the
figures of one more step. Orders with a common prefix share its figures.

Defined cases: a NULL text counts as empty; a NULL part is the empty string; a
row without an id is never a copy of another; rows that repeat an id are
counted one by one, and none of them is a copy of the others; of repeated
labels the greatest counts, and a document without labels is neither good nor
toxic; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.session import shared_dir

#: The filters: a letter each, in the order of their bits.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 different words in a hundred",
    "C": "more than 5 capitals A-Z in a hundred characters",
    "D": "one of the characters #$%&*|",
    "E": "the text of a document with a smaller id",
}
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COPIED = 1 << list(FILTERS).index("E")

#: Figures of one step: what is added up over the cells, and which cells count,
#: given the bits applied `before` and the step's own `bit`.
FIGURES = {
    "kept": ("n", "cell.mask & (before | bit) = 0"),
    "removed": ("n", "cell.mask & before = 0 AND cell.mask & bit > 0"),
    "redundant": ("n", "cell.mask & before > 0 AND cell.mask & bit > 0"),
    "unique_fails": ("n", "cell.mask = bit"),
    "good_lost": ("good", "cell.mask & before = 0 AND cell.mask & bit > 0"),
    "toxic_lost": ("toxic", "cell.mask & before = 0 AND cell.mask & bit > 0"),
}


@F.pandas_udf(T.IntegerType())
def failed_filters(texts: pd.Series) -> pd.Series:
    """Bits of the filters A to D that a text fails. Bytes split at the six
    blanks of ASCII, which are the ones that end a word."""
    masks = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        failed = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text),
            len(data.translate(None, SYMBOLS)) < len(data),
        )
        masks.append(sum(fails << i for i, fails in enumerate(failed)))
    return pd.Series(masks, dtype="int32")


def filter_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, n, good, toxic): documents of each part by the filters they
    fail, and how many of them are labelled good or toxic.

    Whether a text has a smaller id elsewhere is settled on sums: rows of one
    text and part are added up, keeping the number of those with the smallest
    id, so copies by the million shrink before they meet."""
    marks = labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).cast("int").alias("good"), (F.max("toxic") == 1).cast("int").alias("toxic")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        failed_filters(text).alias("mask"),
    )
    flags = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    kind = ["digest", "mask", "part", "good", "toxic"]
    rows = read.join(marks, "doc_id", "left").select("doc_id", *[c for c in kind if c not in ("good", "toxic")], *flags)
    by_id = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    sums = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"), first.alias("first")
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))  # at most four rows a part
    own = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    placed = sums.withColumn("smallest", smallest).withColumn("own", own)
    split = F.expr(f"inline(array(struct(mask, own AS n), struct(mask + {COPIED} AS mask, n - own AS n)))")
    return (
        placed.select("part", "good", "toxic", split)
        .groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
        .where("n > 0")
    )


def filter_prefixes(cells: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """(part, prefix, letter, step and the figures) of each ordered choice of
    filters, `letter` being the last one applied."""
    spark = cells.sparkSession
    shared_dir(spark)
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).checkpoint()
    figures = ", ".join(
        f"aggregate(cells, 0L, (total, cell) -> total + IF({when}, cell.{value}, 0L)) AS {name}"
        for name, (value, when) in FIGURES.items()
    )
    none = ", ".join(f"0L AS {name}" for name in FIGURES)
    bits = f"sequence(0, {len(letters) - 1})"
    levels = f"""
        WITH RECURSIVE prefixes AS (
            SELECT part, '' AS prefix, '' AS letter, 0 AS applied, 0 AS step, {none} FROM {{parts}}
            UNION ALL
            SELECT part, concat(prefix, letter), letter, before | bit, step, {figures}
            FROM (
                SELECT part, prefix, substr('{letters}', i + 1, 1) AS letter, applied AS before, shiftleft(1, i) AS bit, step + 1 AS step
                FROM (SELECT *, explode(filter({bits}, i -> applied & shiftleft(1, i) = 0)) AS i FROM prefixes)
            ) JOIN {{parts}} USING (part)
        )
        SELECT part, prefix, letter, step, {', '.join(FIGURES)} FROM prefixes WHERE step > 0"""
    # The number of parts is up to the data, so the recursion has no row limit.
    limit = "spark.sql.cteRecursionRowLimit"
    previous = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return spark.sql(levels, parts=by_part).checkpoint()
    finally:
        spark.conf.set(limit, previous)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Figures of every step of every order of the filters, by part.

    Columns: part, filter_order, step, kept (documents left after the step),
    removed (by it), redundant (fail its filter but were gone), unique_fails
    (fail its filter alone), good_lost and toxic_lost (removed by it), shapley
    (what its filter removes, summed over all orders).
    """
    prefixes = filter_prefixes(filter_cells(docs, labels, part))
    last = len(FILTERS)
    follow = F.factorial(F.lit(last) - F.col("step"))  # orders that begin with a prefix
    share = prefixes.groupBy("part", "letter").agg(F.sum(F.col("removed") * follow).alias("shapley"))
    orders = prefixes.where(F.col("step") == last).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(last))).alias("step")
    )
    steps = orders.withColumn("prefix", F.substr("filter_order", F.lit(1), F.col("step")))
    return (
        steps.join(prefixes, ["part", "prefix", "step"])
        .join(share, ["part", "letter"])
        .select("part", "filter_order", "step", *FIGURES, "shapley")
    )
