"""Credentials in text, told apart by how many repositories and owners hold the same value.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.session import cut_lineage

_VALUE = r"[A-Za-z0-9+/_.=-]+"
#: Kind, pattern, group that holds the secret and its least length, in order of rank.
KINDS = (
    ("assign", rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: A cheap test that every text with a span of a kind passes.
_MAY_HOLD = (r"[pPsStTaA](?i:assword|asswd|ecret|oken|pi_?key)", r"AKIA[A-Z0-9]{14}", r"[0-9a-f]{16}")
_SPAN = "kind:string,rank:int,start:bigint,end:bigint,value_hash:string"


def _spans(text: Column) -> Column:
    """Spans of all kinds that are long enough.

    A match begins after all gaps and matches before it, so one fold over their lengths
    places them all.
    """
    return F.concat(*(_spans_of(text, rank, *kind) for rank, kind in enumerate(KINDS)))


def _spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["match"])
        value = F.regexp_extract(part["match"], pattern, group)
        span = F.struct(
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            start.alias("start"),
            end.alias("end"),
            F.sha2(value, 256).alias("value_hash"),
        )
        spans = F.when(F.length(value) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.from_json(F.lit('{"at": 0, "spans": []}'), f"struct<at:bigint,spans:array<struct<{_SPAN}>>>")
    return F.aggregate(parts, nothing, place, lambda done: done["spans"])


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    common: int = 3,
) -> DataFrame:
    """Find credentials in every whole text and judge each by who holds the same value.

    Kinds: ``assign``, a value given to a name such as password or token; ``access``, an access
    key id; ``hex``, a long run of hexadecimal digits. Spans of one kind never overlap.

    A value that stands in ``common`` repositories or more, of at least two owners, is an
    ``example`` that people copy; one that at most one known owner holds is ``live``; any other
    is ``shared``. Only hashes of values are compared. They are counted before the shuffle, so a
    value that a third of all documents hold costs one row per task, repository and owner.

    Returns per input row ``doc_id`` and ``found``: spans by start, then kind as listed, with
    ``start`` and ``end`` in characters (end exclusive), ``value_hash``, ``n_repositories``,
    ``n_owners`` and ``verdict``. A null, empty or clean text has an empty list. Repeated rows
    each get theirs. Other columns of the input are ignored.
    """
    text = F.col(f"`{text_col}`")
    none = F.from_json(F.lit("[]"), f"array<struct<{_SPAN}>>")
    scanned = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{id_col}`").alias("doc_id"),
            F.col(f"`{repository_col}`").cast("string").alias("repository"),
            F.col(f"`{owner_col}`").cast("string").alias("owner"),
            F.when(reduce(or_, map(text.rlike, _MAY_HOLD)), _spans(text)).otherwise(none).alias("found"),
        ),
        "secrets",
    )
    spans = scanned.where(F.size("found") > 0).select("row", "doc_id", "repository", "owner", F.inline("found"))
    spread = (
        spans.select("value_hash", "repository", "owner")
        .distinct()
        .groupBy("value_hash")
        .agg(F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners"))
    )
    verdict = (
        F.when((F.col("n_owners") >= 2) & (F.col("n_repositories") >= common), "example")
        .when(F.col("n_owners") <= 1, "live")
        .otherwise("shared")
    )
    fields = ("start", "rank", "kind", "end", "value_hash", "n_repositories", "n_owners", "verdict")
    judged = (
        spans.join(spread, "value_hash")
        .withColumn("verdict", verdict)
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("found"))
        .select("doc_id", "found")
    )
    clean = scanned.where(F.size("found") == 0).select("doc_id", F.from_json(F.lit("[]"), judged.schema["found"].dataType).alias("found"))
    return clean.unionByName(judged)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in the whole ``documents`` table; each document is a repository of its source."""
    found = scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    places = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in KINDS),
        F.sha2(places, 256).alias("base_sha256"),
        places.alias("spans"),
        F.array_join(F.transform("found", lambda s: s["verdict"]), ",").alias("verdicts"),
    )
