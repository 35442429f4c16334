"""Compare replicas of WARC archives by Merkle trees and locate damaged records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripmart.llm.storage import stored

LEAF_BYTES, FANOUT = 1 << 20, 16


def warc_record(url: Column, record_id: Column, payload: Column) -> Column:
    """The bytes of one WARC/1.0 resource record."""
    body = payload.cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), record_id.cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.coalesce(F.length(body), F.lit(0)).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), F.coalesce(body, F.lit(b"")), F.lit(b"\r\n\r\n"))


def _leaves(records: DataFrame) -> DataFrame:
    return stored(records.where("archive is not null and offset is not null").select(
        F.col("archive").cast("string").alias("archive"), F.col("offset").cast("long").alias("offset"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")), "record-hashes")


def _above(nodes: DataFrame, position: str, width: int) -> DataFrame:
    """Nodes over the ordered children in each range of ``width``: archive, node, hash."""
    children = F.array_sort(F.collect_list(F.struct(F.col(position).alias("at"), "hash")))
    return (nodes.groupBy("archive", F.floor(F.col(position) / width).cast("long").alias("node")).agg(children.alias("children"))
            .select("archive", "node", F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["at"], c["hash"])), ","), 256).alias("hash")))


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two copies of the same archives differ: archive, offset, problem, expected and found.

    Both tables hold one row per record: archive, offset in bytes and record. Each record is
    hashed; records in a range of LEAF_BYTES form the lowest nodes and FANOUT neighbours each
    node above, up to one root for each archive. Roots are compared first, and only children of differing nodes
    are looked at below, so sound archives cost one comparison each. An archive of any size is spread
    over its ranges.

    A record is ``corrupt`` if its hash differs, ``missing`` or ``extra`` if only the
    first or the second table has it. A null record is empty, and rows without
    archive or offset are left out. Of an offset that occurs more than once all hashes are compared, so a lost copy
    of a repeated record is ``missing`` too.
    """
    sides = [_leaves(records), _leaves(replica)]
    highest = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides)
    levels = [[stored(_above(s, "offset", LEAF_BYTES), "range-hashes") for s in sides]]
    span = highest // LEAF_BYTES
    while span:
        levels.append([stored(_above(s, "node", FANOUT), "range-hashes") for s in levels[-1]])
        span //= FANOUT

    differing = None
    for ours, theirs in reversed(levels):
        if differing is not None:
            parents = differing.select("archive", F.col("node").alias("parent"))
            inside = lambda s: s.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "parent"], "left_semi")
            ours, theirs = inside(ours), inside(theirs)
        pairs = ours.join(theirs.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
        differing = stored(pairs.where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node"), "differing-ranges")

    def suspects(side: DataFrame, name: str) -> DataFrame:
        near = side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(differing, ["archive", "node"], "left_semi")
        return near.groupBy("archive", "offset").agg(F.array_sort(F.collect_list("hash")).alias(name))

    both = suspects(sides[0], "expected").join(suspects(sides[1], "found"), ["archive", "offset"], "full")
    copies = lambda side: F.coalesce(F.size(side), F.lit(0))
    problem = F.when(copies("found") < copies("expected"), "missing").when(copies("found") > copies("expected"), "extra").otherwise("corrupt")
    return both.where(~F.col("expected").eqNullSafe(F.col("found"))).select(
        "archive", "offset", problem.alias("problem"), *(F.array_join(c, ",").alias(c) for c in ("expected", "found")))
