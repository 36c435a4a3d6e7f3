"""WARC archives of web pages, and an audit that finds where replicas of an archive differ.

Records are hashed, and the hashes of ordered offset ranges form a tree per archive. Equal
roots prove equal archives; where roots differ, only differing branches are looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from presswork.session import cut_lineage

#: What stands between two records of a WARC file.
BREAK = "\r\n\r\n"
#: Bits of an offset that one level of the tree covers, and of the lowest ranges.
_FAN_BITS = 6
_LEAF_BITS = 16
#: Levels above the lowest; a root covers archives of up to a terabyte.
_LEVELS = 4


def archive_pages(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """WARC 1.1 resource records of ``pages`` (page_id, url, html), in archives of ``per_archive`` page ids.

    Returns archive, offset (bytes before the record in its file), page_id and record. Records
    stand in the order of page id, url and text. A null page has an empty body, a null url none;
    rows without a page id share one archive, ``-1``. Repeated rows are repeated records.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    body = F.coalesce("html", F.lit(""))
    number = F.concat_ws("-", F.substring(F.sha2(F.concat_ws("\n", "page_id", "url", "html"), 256), 1, 32))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.lit("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), number, F.lit(">"))),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.col("url"))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )
    rows = pages.select(
        F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).cast("long").alias("archive"), "page_id", record.alias("record")
    )
    size = F.octet_length("record") + len(BREAK)
    before = W.partitionBy("archive").orderBy("page_id", "record").rowsBetween(W.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def write_archives(records: DataFrame, path: str) -> None:
    """Write each archive as one WARC file in ``path/archive=N``."""
    (
        records.repartition("archive").sortWithinPartitions("archive", "offset")
        .select("archive", "record").write.partitionBy("archive").option("lineSep", BREAK).text(path)
    )


def fixity_tree(records: DataFrame) -> DataFrame:
    """Hashes of every record (level -1) and of every range of offsets, up to the root of each archive.

    A range's hash covers the hashes and places of what lies in it, in order; a range on level 0
    holds few records, one above at most 64 ranges. Repeated offsets are told apart by hash.
    """
    leaves = records.select("archive", "offset", F.sha2("record", 256).alias("hash"), F.octet_length("record").cast("long").alias("size"))
    level = cut_lineage(leaves.select("archive", F.lit(-1).alias("level"), F.col("offset").alias("place"), "hash", "size"), "leaves")
    tree = level
    for number in range(_LEVELS + 1):
        bits = _FAN_BITS if number else _LEAF_BITS
        level = (
            level.groupBy("archive", F.shiftright("place", bits).alias("up"))
            .agg(F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))),
                                                 lambda c: F.concat_ws(":", c["place"], c["hash"])), ","), 256).alias("hash"),
                 F.sum("size").alias("size"))
            .select("archive", F.lit(number).alias("level"), F.col("up").alias("place"), "hash", "size")
        )
        tree = tree.unionByName(level)
    return tree


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives (archive, offset, record).

    Roots are compared first. Below a differing range, its children are compared, level by
    level, so equal parts of an archive are never read again. Returns archive, offset, size and
    ``fault``: ``altered`` (another record stands at its offset), ``missing`` (not in
    ``replica``) or ``added`` (only there). In the differing ranges records are matched by their
    hash first, so those that a lost or longer record only moved are no faults. Equal or empty
    replicas give no rows. Nulls in ``record`` count as missing.
    """
    ours, theirs = (cut_lineage(fixity_tree(r.where("record is not null")), "fixity") for r in (records, replica))
    keys = ["archive", "level", "place"]

    def within(tree: DataFrame, number: int, above: DataFrame | None) -> DataFrame:
        side = tree.where(F.col("level") == number)
        if above is None:
            return side
        bits = _FAN_BITS if number >= 0 else _LEAF_BITS
        return side.join(above, (side["archive"] == above["a"]) & (F.shiftright(side["place"], bits) == above["p"]), "left_semi")

    def differing(number: int, above: DataFrame | None) -> DataFrame:
        sides = [within(tree, number, above).select(*keys, F.col("hash").alias(name)) for tree, name in ((ours, "ours"), (theirs, "theirs"))]
        return sides[0].join(sides[1], keys, "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))

    above = None
    for number in range(_LEVELS, -1, -1):
        above = cut_lineage(differing(number, above).select(F.col("archive").alias("a"), F.col("place").alias("p")), "branches")
    copy = F.row_number().over(W.partitionBy("archive", "hash").orderBy("place")).alias("copy")
    records_in = [cut_lineage(within(tree, -1, above).select("archive", "place", "hash", "size", copy), "records") for tree in (ours, theirs)]
    turn = F.row_number().over(W.partitionBy("archive", "place").orderBy("hash")).alias("turn")
    left = [
        a.join(b, ["archive", "hash", "copy"], "left_anti").select("archive", "place", turn, F.col("size").alias(name))
        for a, b, name in ((*records_in, "ours"), (*reversed(records_in), "theirs"))
    ]
    fault = F.when(F.isnull("theirs"), "missing").when(F.isnull("ours"), "added").otherwise("altered")
    return left[0].join(left[1], ["archive", "place", "turn"], "full").select(
        "archive", F.col("place").alias("offset"), F.coalesce("ours", "theirs").alias("size"), fault.alias("fault")
    )
