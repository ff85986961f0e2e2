"""Credentials in documents, weighed by how widely each value is copied.

Fixed patterns find assignments, access keys and hexadecimal keys. Other
opaque tokens are only candidates: over the whole corpus, the repositories
and owners that hold each value are counted. A value that many owners share,
or that stands in many repositories of one owner, is a copied example; one
that stays in its place looks live and is reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcurate.llm.spans import labelled, with_spans, written
from nestcurate.sources.tables import shared_dir

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
#: A value with more owners or in more repositories than this is a copied example.
LIVE_OWNERS = 2
LIVE_REPOSITORIES = 10
#: The part of an assignment before its value.
_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""


def _outside(spans: Column, others: Column) -> Column:
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def find_secrets(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the row without its text), assign, access, hex, live and copied.

    Each of the five is an array of spans with start, end and the value's
    hash; those of ``live`` and ``copied`` also have its numbers of owners and
    repositories. ``live`` holds further tokens that mix letters and digits,
    overlap none of the fixed patterns and have at most ``LIVE_OWNERS`` owners
    and ``LIVE_REPOSITORIES`` repositories; ``copied`` lists all values of any
    kind with more of either. Null owners or repositories are not counted. Null texts have no secrets.
    """
    shared_dir(docs.sparkSession)
    kept = [F.col(c) for c in docs.columns if c != text]
    rows = docs.select(F.struct(*kept).alias("doc"), repository.alias("repository"), owner.alias("owner"), F.col(text).alias("text"))
    found = with_spans(rows, "text", PATTERNS)

    def hashed(kind: str, value=lambda v: v) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(value(s["value"])).alias("value")))

    # An assigned value counts under the same hash wherever it stands.
    assigned = F.filter("assign", lambda s: F.length(F.regexp_replace(s["value"], _NAME, "")) >= 6)
    opaque = F.filter("opaque", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    slim = found.withColumns({"assign": assigned, "opaque": opaque}).select(
        F.monotonically_increasing_id().alias("row"), "doc", "repository", "owner",
        hashed("assign", lambda v: F.regexp_replace(v, _NAME, "")).alias("assign"),
        hashed("access").alias("access"), hashed("hex").alias("hex"), hashed("opaque").alias("opaque"))
    fixed = F.concat("assign", "access", "hex")
    rows = slim.withColumn("opaque", _outside(F.col("opaque"), fixed)).checkpoint()

    values = rows.select("row", "repository", "owner", F.explode(F.array_distinct(
        F.transform(F.concat("assign", "access", "hex", "opaque"), lambda s: s["value"]))).alias("value"))
    spread = values.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(
        F.count("repository").alias("repositories")).groupBy("value").agg(
        F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    counts = values.select("row", "value").join(spread, "value").groupBy("row").agg(F.map_from_entries(F.collect_list(
        F.struct("value", F.struct("owners", "repositories")))).alias("counts"))

    def counted(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.try_element_at("counts", s["value"])["owners"].alias("owners"),
            F.try_element_at("counts", s["value"])["repositories"].alias("repositories")))

    def shared(s: Column) -> Column:
        return (s["owners"] > LIVE_OWNERS) | (s["repositories"] > LIVE_REPOSITORIES)

    return rows.join(counts, "row", "left").select(
        "doc", "assign", "access", "hex",
        F.filter(counted(F.col("opaque")), lambda s: ~shared(s)).alias("live"),
        F.filter(counted(F.concat("assign", "access", "hex", "opaque")), shared).alias("copied"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts, places and a digest of the places per row of ``find_secrets``, with its ``doc``."""
    fixed = {k: F.col(k) for k in ("assign", "access", "hex")}
    return found.select(
        "doc", *[F.size(c).cast("long").alias(f"n_{k}") for k, c in fixed.items()],
        F.sha2(written(labelled(fixed)).cast("binary"), 256).alias("base_sha256"),
        written(labelled({**fixed, "live": F.col("live")})).alias("spans"),
        F.size("live").cast("long").alias("n_live"), F.size("copied").cast("long").alias("n_copied"),
        F.transform(F.concat("live", "copied"), lambda s: s.dropFields("value")).alias("spread"))
