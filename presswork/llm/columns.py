"""Append columns computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.llm.textblock import blocks
from presswork.session import cut_lineage

#: Bytes of text computed and sent back at a time, which bounds a worker's memory.
SLICE = 1 << 21
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` rows at a time to Python workers in this session.

    The default of 10,000 is made for narrow rows; as many long texts would need several
    hundred megabytes in each worker.
    """
    if int(spark.conf.get(_BATCH_ROWS)) > rows:
        spark.conf.set(_BATCH_ROWS, rows)


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    added: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the columns ``added`` that ``compute`` makes from the texts.

    ``compute`` gets the texts of a batch and returns one array per added column, row for
    row. An added column replaces one of the same name, in any letter case.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [i for i, name in enumerate(docs.columns) if name.lower() not in taken and (keep is None or name in keep)]
    schema = StructType([docs.schema.fields[i] for i in kept] + new.fields)
    names = schema.names
    inputs = docs.select(
        *(docs[f"`{docs.columns[i]}`"].alias(f"c{n}") for n, i in enumerate(kept)),
        docs[f"`{text_col}`"].cast("string").alias("text"),
    )
    width = len(kept)
    limit_batches(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in blocks(batch.column(width), SLICE):
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *compute(part.column(width))], names=names)
        pa.default_memory_pool().release_unused()

    return inputs.mapInArrow(work, schema)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with every column but ``used`` under a name of its own, and what turns its rows back.

    For operators that only choose or change rows: a column of the input that is named like
    one they add keeps its values.
    """
    held = [c if c in used else f"held_{i}_" for i, c in enumerate(docs.columns)]
    back = lambda rows: rows.select(*(F.col(f"`{h}`").alias(c) for h, c in zip(held, docs.columns)))
    return docs.toDF(*held), back


def small_side(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Materialise ``table`` and mark it for broadcast only if it holds at most ``rows`` narrow rows.

    A larger table is joined by a shuffle.
    """
    table = cut_lineage(table, "side")
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
