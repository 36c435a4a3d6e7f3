"""Field lifespan of replaced units: event projection, run statistics and serial analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions.text import composite_key, normalize_serial, prefix
from presswork.operators.ranks import exact_median

ID = "BLANKETS_ID"
LIFE = "Optimized_Lifespan"
RUN_WIDTH = 7
SERIAL_WIDTH = 10
VALID_ID_LENGTH = 13

# Event columns carried from a replacement into the certified data sets, in order.
EVENT_COLUMNS: tuple[str, ...] = (
    "Press_Serial_Number", "Replacement_DateTime", "ROR", "Consumable_Type", "Optimized_Lifespan",
    "Is_Last_Replacement", "Consumable_Maturity", "DOA_Count", "DOP_Count", "Changed_Date_Time",
    "Replacement_Monthly_Date_Id", "ETL_Date", "Click_Charge", "Ownership", "Product_Number",
    "Description", "Product_Group", "Press_Group", "Family_type", "Series", "Press_Segment",
    "Current_SW_Version_ID", "Site_Region",
)

STAT_COLUMNS: tuple[str, ...] = (
    "Total_Imperssion_Per_Run", "Count_Blankets_Per_Run", "Avg_Lifespan_Per_Run",
    "Median_Lifespan_Per_Run", "Lifespan_Stdev",
)

# Product, press and contract attributes of the segment statistics.
SEGMENT_COLUMNS: tuple[str, ...] = (
    "Product_Group", "Press_Group", "Family_type", "Series", "Press_Segment", "Product_Number",
    "Click_Charge", "Lifespan_Guidelines",
)


def run_of(c: Column | str = ID) -> Column:
    """Production run: the first 7 characters of a unit id."""
    return prefix(c, RUN_WIDTH)


def serial_of(c: Column | str = ID) -> Column:
    """Unit serial: the first 10 characters of a replacement id."""
    return prefix(c, SERIAL_WIDTH)


def well_formed(c: Column | str = ID) -> Column:
    """Replacement ids of exactly 13 characters (spaces and tabs count)."""
    return F.length(c) == VALID_ID_LENGTH


def project_replacements(replacements: DataFrame) -> DataFrame:
    """Run, serial and row id of every replacement plus the 23 event columns; repeats kept."""
    return replacements.select(
        run_of().alias("Run_Number"),
        serial_of().alias("Blanket_Serial_Number"),
        F.col("Impact_RowID").alias("Blanket_RowID"),
        *EVENT_COLUMNS,
    )


def valid_replacements(replacements: DataFrame) -> DataFrame:
    """Projected events with a 13-character id, an official lifespan and a product group."""
    return project_replacements(
        replacements.where(
            well_formed() & (F.col("Is_Lifespan_Official") == "YES") & F.col("Product_Group").isNotNull()
        )
    )


def exclude_early_failures(replacements: DataFrame) -> DataFrame:
    """Projected events of units not dead on arrival or on placement (counts NULL or <= 0)."""
    def alive(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) <= 0)

    return project_replacements(replacements).where(alive("DOA_Count") & alive("DOP_Count"))


def lifespan_measures(df: DataFrame, groups: Sequence[str], stdev_name: str = "Lifespan_Stdev") -> DataFrame:
    """The five lifespan measures per group of ``df`` (which has ``Optimized_Lifespan`` and the id).

    Totals and spreads use partial aggregation; the exact median comes from the
    distributed rank search, so no group is held by one task. NULL group values are
    groups too, and are matched null-safely.
    """
    groups = list(groups)
    base = df.groupBy(*groups).agg(
        F.sum(LIFE).cast("bigint").alias("Total_Imperssion_Per_Run"),
        F.count(ID).alias("Count_Blankets_Per_Run"),
        F.avg(LIFE).try_cast("int").alias("Avg_Lifespan_Per_Run"),
        F.stddev_samp(LIFE).try_cast("int").alias(stdev_name),
    )
    med = exact_median(df, groups, LIFE, "Median_Lifespan_Per_Run")
    b, m = base.alias("b"), med.alias("m")
    cond = [F.col(f"b.`{g}`").eqNullSafe(F.col(f"m.`{g}`")) for g in groups]
    return b.join(m, cond, "left").select(
        *[F.col(f"b.`{g}`").alias(g) for g in groups],
        "b.Total_Imperssion_Per_Run",
        "b.Count_Blankets_Per_Run",
        "b.Avg_Lifespan_Per_Run",
        F.col("m.Median_Lifespan_Per_Run").cast("int").alias("Median_Lifespan_Per_Run"),
        f"b.{stdev_name}",
    )


def run_lifespan_stats(replacements: DataFrame) -> DataFrame:
    """Per run (NULL included): total, event count, truncated mean, observed median, truncated stdev."""
    return lifespan_measures(replacements.withColumn("Run_Number", run_of()), ["Run_Number"])


def run_lifespan_median_approx(replacements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median lifespan per run from a mergeable quantile sketch (rank error at most n / accuracy)."""
    return (
        replacements.withColumn("Run_Number", run_of())
        .groupBy("Run_Number")
        .agg(
            F.count(ID).alias("Count_Blankets_Per_Run"),
            F.percentile_approx(LIFE, 0.5, accuracy).cast("int").alias("Median_Lifespan_Per_Run"),
        )
    )


def segment_lifespan_stats(
    replacements: DataFrame, dims: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """The five measures per run and product, press and contract attributes (13-character ids)."""
    rows = replacements.where(well_formed() & F.col("Product_Group").isNotNull()).withColumn("Run_Number", run_of())
    return lifespan_measures(rows, ["Run_Number", *dims], stdev_name="Stdev")


def attach_run_stats(replacements: DataFrame) -> DataFrame:
    """Projected events with their run's statistics; a NULL run gets NULL statistics.

    A left equi-join of events to one row per run: Spark broadcasts the statistics
    when they are small at run time and splits a skewed run otherwise.
    """
    return project_replacements(replacements).join(run_lifespan_stats(replacements), "Run_Number", "left")


def run_stdev_window(replacements: DataFrame) -> DataFrame:
    """Each well-formed replacement with the sample deviation of its run's lifespans (DOUBLE).

    Computed as a partial aggregate joined back rather than a window over the run,
    so a run holding a large share of rows is never buffered by one task.
    """
    rows = replacements.where(well_formed()).select("Impact_RowID", run_of().alias("Run_Number"), LIFE)
    dev = rows.groupBy("Run_Number").agg(F.stddev_samp(LIFE).alias("run_stdev"))
    return rows.join(dev, "Run_Number", "left").select("Impact_RowID", "Run_Number", LIFE, "run_stdev")


def install_lifespan(replacements: DataFrame, cap: int = 1_000_000) -> DataFrame:
    """Per installation key (press + upper-cased id): the sum of the longest life per reason.

    ``ROR_PER_SN`` counts the distinct non-NULL reasons. Keys with a total at or above
    ``cap`` (implausible) or without any lifespan are left out.
    """
    keyed = replacements.select(
        composite_key("Press_Serial_Number", F.upper(ID)).alias("SN_Key"), "ROR", LIFE
    )
    # Within one (key, reason) group the distinct non-NULL reasons number 1, or 0 for NULL.
    per_reason = keyed.groupBy("SN_Key", "ROR").agg(
        F.max(LIFE).alias("_max"), F.max(F.when(F.col("ROR").isNotNull(), 1).otherwise(0)).alias("_codes")
    )
    per_key = per_reason.groupBy("SN_Key").agg(
        F.sum("_max").cast("bigint").alias("lifespan"), F.sum("_codes").cast("bigint").alias("ROR_PER_SN")
    )
    return per_key.where(F.col("lifespan") < cap)


def serial_usage(replacements: DataFrame) -> DataFrame:
    """Replacement count and total impressions per upper-cased unit id, most replaced first."""
    return (
        replacements.groupBy(F.upper(ID).alias("Consumable_SN"))
        .agg(F.count(F.lit(1)).alias("counter"), F.sum(LIFE).cast("bigint").alias("impression"))
        .orderBy(F.desc("counter"), F.asc("Consumable_SN"))
    )


def repeated_serials(replacements: DataFrame, n: int = 2) -> DataFrame:
    """Unit ids replaced exactly ``n`` times, by total impressions."""
    return (
        serial_usage(replacements)
        .where(F.col("counter") == n)
        .select("counter", "Consumable_SN", "impression")
        .orderBy(F.desc_nulls_last("impression"), F.asc("Consumable_SN"))
    )


def reuse_histogram(replacements: DataFrame) -> DataFrame:
    """Per replacement count: how many unit ids and their mean total impressions."""
    return (
        serial_usage(replacements)
        .groupBy("counter")
        .agg(F.count(F.lit(1)).alias("serials"), F.avg("impression").alias("avg_impression"))
        .orderBy(F.desc("counter"))
    )


def serial_history(replacements: DataFrame, serials: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """All events of reinstalled units (or of ``serials``), newest first per unit.

    ``serials`` defaults to the ids replaced at least twice. A list is matched with
    ``isin``; a DataFrame of ``Consumable_SN`` with a semi-join.
    """
    key = F.upper(ID)
    if isinstance(serials, (list, tuple)):
        rows = replacements.where(key.isin(*serials))
    else:
        if serials is None:
            serials = serial_usage(replacements).where(F.col("counter") >= 2).select("Consumable_SN")
        rows = replacements.join(serials, key == serials["Consumable_SN"], "left_semi")
    return rows.orderBy(key.asc(), F.desc("Replacement_DateTime"))


def trace_replacements(replacements: DataFrame, inspections: DataFrame) -> DataFrame:
    """Well-formed replacements joined to their distinct graded unit rows by serial."""
    units = inspections.select("Run_Number", "Blanket_Serial_Number", "BLK_Quality_Status_Flag").distinct()
    events = replacements.where(well_formed()).select(
        "Impact_RowID", ID, LIFE, serial_of().alias("_serial")
    )
    return events.join(units, events["_serial"] == units["Blanket_Serial_Number"]).select(
        "Impact_RowID", ID, "Blanket_Serial_Number", "Run_Number", "BLK_Quality_Status_Flag", LIFE
    )


def trace_normalized_serials(replacements: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every replacement with the graded units whose serial is the same but for case and padding.

    ``match`` tells an ``exact`` serial from a ``normalised`` one; a replacement without a
    unit stays once, as ``none``. Serials that are blank match nothing.
    """
    units = (
        inspections.select("Run_Number", "Blanket_Serial_Number", "BLK_Quality_Status_Flag").distinct()
        .withColumn("_unit", normalize_serial("Blanket_Serial_Number"))
        .where(F.col("_unit") != "")
    )
    events = replacements.select("Impact_RowID", ID, LIFE, normalize_serial(ID).alias("Serial_Number"))
    same = F.left(ID, F.lit(SERIAL_WIDTH)) == F.col("Blanket_Serial_Number")
    return events.join(units, F.col("Serial_Number") == F.col("_unit"), "left").select(
        "Impact_RowID", ID, "Serial_Number", "Run_Number", "BLK_Quality_Status_Flag", LIFE,
        F.when(F.isnull("_unit"), "none").when(same, "exact").otherwise("normalised").alias("match"),
    )


def wear_out_curve(replacements: DataFrame, worn: str) -> DataFrame:
    """Product-limit estimate of surviving units per product group, at each lifespan where one wore out.

    A replacement for the reason ``worn`` wore out; any other was taken off still good, and
    counts as at risk up to its lifespan. Copies of a row count once; unknown and negative
    lifespans are left out. Rows are first counted per group and lifespan, so the running sums
    cover distinct lifespans only.
    """
    counts = (
        replacements.where("Optimized_Lifespan >= 0").dropDuplicates(["Impact_RowID"])
        .groupBy("Product_Group", F.col("Optimized_Lifespan").alias("impressions"))
        .agg(F.count("*").alias("units"), F.count_if(F.col("ROR") == worn).alias("worn_out"))
    )
    longest_first = Window.partitionBy("Product_Group").orderBy(F.desc("impressions")).rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("units").over(longest_first)).where("worn_out > 0")
    so_far = Window.partitionBy("Product_Group").orderBy("impressions").rowsBetween(Window.unboundedPreceding, 0)
    surviving = F.product(1 - F.col("worn_out") / F.col("at_risk")).over(so_far)
    return steps.select("Product_Group", "impressions", "at_risk", "worn_out", surviving.alias("surviving"))
