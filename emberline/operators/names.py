"""Names that are written in several ways: which of them are alike, and which form groups them.

Two names are alike if five times their edit distance is at most the length of
the longer one. If d edits turn one name into another and the shorter one is
cut into d + 1 pieces, one piece at least is left whole and shifted by few
places. Names are joined on such pieces, so that only likely pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import materialize

#: One edit is allowed for this many characters of the longer name.
PER_EDIT = 5


def clean_form(name: Column) -> Column:
    """Upper case, without blanks, tabs and line breaks at the ends, and runs of them inside as one blank."""
    return F.upper(F.regexp_replace(F.regexp_replace(name, r"[ \t\r\n]+", " "), "^ | $", ""))


def alike_pairs(names: DataFrame) -> DataFrame:
    """(a, b) for all pairs of distinct texts in column `name` that are alike, in one of the two orders."""
    sized = names.select("name", F.length("name").alias("n"))

    def upto(first: Column | int, last: Column) -> Column:
        first = first if isinstance(first, Column) else F.lit(first)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    # The shorter name, for every number of edits that a longer partner may allow.
    most = F.floor(F.col("n") / (PER_EDIT - 1)).cast("int")
    pieces = sized.withColumn("d", upto(F.greatest(F.lit(1), F.floor(F.col("n") / PER_EDIT).cast("int")), most)).withColumn("i", upto(0, F.col("d")))
    start, end = (F.floor((F.col("i") + k) * F.col("n") / (F.col("d") + 1)).cast("int") for k in (0, 1))
    pieces = pieces.select(F.col("name").alias("a"), "d", "i", F.col("n").alias("short"), F.substring("name", start + 1, end - start).alias("piece"))
    # The longer one, for every length that the shorter may have. Edits before a piece shift it from the
    # front, and edits after it from the back.
    longer = sized.withColumn("d", F.floor(F.col("n") / PER_EDIT).cast("int")).where("d > 0")
    longer = longer.withColumn("short", upto(F.greatest(F.lit(1), F.col("n") - F.col("d")), F.col("n"))).withColumn("i", upto(0, F.col("d")))
    start, end = (F.floor((F.col("i") + k) * F.col("short") / (F.col("d") + 1)).cast("int") for k in (0, 1))
    shift, left = F.col("n") - F.col("short"), F.col("d") - F.col("i")
    low = F.greatest(F.lit(0), start - F.col("i"), start + shift - left)
    high = F.least(F.col("n") - (end - start), start + F.col("i"), start + shift + left)
    longer = longer.withColumn("size", end - start).withColumn("at", upto(low, high))
    longer = longer.select(F.col("name").alias("b"), "d", "i", "short", F.substring("name", F.col("at") + 1, F.col("size")).alias("piece"))
    pairs = pieces.join(longer, ["d", "i", "short", "piece"]).where(F.col("a") != F.col("b")).select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") * PER_EDIT <= F.greatest(F.length("a"), F.length("b")))


def name_groups(names: DataFrame) -> DataFrame:
    """(name, root) for each distinct `name`: names alike, directly or through others, share a root.

    The smallest name of each group spreads to its neighbours until nothing
    changes. This takes as many passes as the longest chain of spellings.
    """
    pairs = alike_pairs(names)
    links = materialize(pairs.union(pairs.select("b", "a")).distinct())
    roots = materialize(names.select("name", F.col("name").alias("root")))
    while True:
        near = links.join(roots, links["b"] == roots["name"]).groupBy(F.col("a").alias("name")).agg(F.min("root").alias("near"))
        moved = materialize(roots.join(near, "name", "left").select("name", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved")))
        roots = moved.select("name", "root")
        if moved.where("moved").isEmpty():
            return roots
