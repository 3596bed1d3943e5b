"""Credentials in texts, told from published examples by who else holds them.

Every text is scanned for values assigned to a password-like name, for cloud
access keys, for long hexadecimal strings, and for other long mixed strings
that might be keys. A value that many owners hold is an example copied from
documentation; a value that one owner alone holds is likely a live credential.
A mixed string is reported as a finding too, unless it is such an example.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import materialize
from emberline.sources.tables import table_path

#: Kinds of finding, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "owned")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}")
#: A text that none of these finds holds no candidate; they only spare most texts the patterns above.
HINTS = (r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]", r"AKIA[A-Z0-9]{16}", r"[A-Za-z0-9_-]{20}")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all candidates of a text, in that order.

    A mixed string that overlaps another finding is left to that one.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    sure, at, reach = sorted((s, e) for s, _, e, _ in found), 0, 0
    for m in MIXED.finditer(text):
        # `reach` is where the findings that start before this string's end have ended, at the latest.
        while at < len(sure) and sure[at][0] < m.end():
            reach = max(reach, sure[at][1])
            at += 1
        if reach <= m.start() and len(set(m[0])) >= 10:
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(texts: pa.Array) -> pa.Array:
    maybe = pa.array([False] * len(texts))
    for hint in HINTS:
        maybe = pc.or_(maybe, pc.fill_null(pc.match_substring_regex(texts, hint), False))
    out: list[list[dict]] = []
    for text, look in zip(texts.to_pylist(), maybe.to_pylist(), strict=True):
        found = candidates(text) if look else []
        out.append([
            {"start": s, "kind": k, "end": e, "value": hashlib.blake2b(v.encode(), digest_size=16).digest()}
            for s, k, e, v in found
        ])
    return pa.array(out, _SPANS)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "owner",
    repo_col: str = "repo",
    example_owners: int = 3,
) -> DataFrame:
    """All credential findings of each text, each with the reach of its value.

    Returns one row per input row: the id and `spans`, an array of (start,
    kind, end, owners, repos, live) in order of start, then kind. Offsets are
    code points, the end exclusive; kind is an index of KINDS; `live` says that
    one owner alone holds the value. `example` marks values of at least
    `example_owners` owners. Mixed strings are findings unless they are
    examples; for them, a text that several owners have copied speaks for one
    owner only, since a leak that is copied is still a leak.

    A null or empty text has no findings; a missing owner or repository counts
    as one of its own. Other columns are ignored.
    """
    scan = F.arrow_udf(_scan, "array<struct<start:int,kind:int,end:int,value:binary>>")
    rows = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            F.struct(F.col(owner_col).alias("x")).alias("_owner"),
            F.struct(F.col(owner_col).alias("x"), F.col(repo_col).alias("y")).alias("_repo"),
            F.xxhash64(text_col).alias("_text"),
            scan(F.col(text_col)).alias("_found"),
        ).withColumn("_row", F.monotonically_increasing_id())
    )
    held = ["_row", "_owner", "_repo", "_text"]
    each = rows.select(*held, F.explode("_found").alias("f")).select(*held, "f.*")
    # Distinct holders first: a value that fills the table is one row per holder and task after that.
    reach = (
        each.select("value", "_owner", "_repo").distinct()
        .groupBy("value").agg(F.count_distinct("_owner").alias("owners"), F.count_distinct("_repo").alias("repos"))
    )
    # Owners by texts of their own, and one more for each text that several have: as many as wrote of the value by themselves.
    authors = (
        each.where(F.col("kind") == KINDS.index("owned")).select("value", "_text", "_owner").distinct()
        .groupBy("value", "_text").agg(F.count("*").alias("n"), F.min("_owner").alias("_owner"))
        .groupBy("value").agg((F.count_distinct(F.when(F.col("n") == 1, F.col("_owner"))) + F.count_if(F.col("n") > 1)).alias("authors"))
    )
    reach = reach.join(authors, "value", "left")
    reach = materialize(reach)  # a stored side lets the join below split a value that is everywhere
    judged = (
        each.join(reach, "value")
        .withColumn("live", F.col("owners") == 1)
        .withColumn("owned", F.col("kind") == KINDS.index("owned"))
        .withColumn("example", F.when(F.col("owned"), F.least("owners", "authors")).otherwise(F.col("owners")) >= example_owners)
        .where(~F.col("owned") | ~F.col("example"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repos", "live", "example"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return rows.select("_row", "_id").join(judged, "_row", "left").select(
        F.col("_id").alias(id_col), F.coalesce("spans", none).alias("spans")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document.

    A document's source is the owner; its documents in one language are a repository.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs.select("doc_id", "text", F.col("source").alias("owner"), F.col("lang").alias("repo")))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number(test):
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(k):
        # One parameter only: Spark would fill a second one with the place in the array.
        return lambda s: s["kind"] == k

    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("owned"))
    return found.select(
        "doc_id",
        *(number(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: s["example"]).alias("n_example"),
    )
