"""Unit grading: passed and graded units, run yield and product families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.text import first_matching_label

UNIT_COLUMNS = ("Run_Number", "Blanket_Serial_Number", "Blanket_Legacy_Part_Nr", "Product_Engineering_Name")
FLAG = "BLK_Quality_Status_Flag"

PASS_FLAG = "1"
FAIL_FLAG = "0"
# Verdicts that mean "not graded" and are left out of the quality data set.
UNGRADED_FLAGS = ("2", "99999")

# Ordered (substring of the engineering name, product family) rules; the first match wins.
FAMILY_RULES: tuple[tuple[str, str], ...] = (
    ("Opal", "OPAL3"),
    ("Cedar", "CEDAR 2"),
    ("Lumen", "LUMEN PLUS_SP"),
    ("Tern", "TERN_SP"),
)


def good_units(inspections: DataFrame) -> DataFrame:
    """Identity columns of passed units that belong to a run; repeats stay."""
    return inspections.where((F.col(FLAG) == PASS_FLAG) & F.col("Run_Number").isNotNull()).select(*UNIT_COLUMNS)


def graded_units(inspections: DataFrame, ungraded: Sequence[str] = UNGRADED_FLAGS) -> DataFrame:
    """Units with a run and a verdict that is not one of ``ungraded``; NULL verdicts drop out."""
    return inspections.where(
        F.col("Run_Number").isNotNull() & F.col(FLAG).isNotNull() & ~F.col(FLAG).isin(*ungraded)
    ).select(*UNIT_COLUMNS, FLAG)


def run_yield(inspections: DataFrame) -> DataFrame:
    """Per run, among pass and fail verdicts: passed rows over rows with a sequence number.

    FLOAT; NULL when no row has a sequence number. It may exceed 1.
    """
    graded = inspections.where(F.col(FLAG).isin(PASS_FLAG, FAIL_FLAG))
    return graded.groupBy("Run_Number").agg(
        F.try_divide(F.count_if(F.col(FLAG) == PASS_FLAG), F.count("Blanket_SEQ_NR")).cast("float").alias("Yield")
    )


def run_yield_variants(inspections: DataFrame) -> DataFrame:
    """Earlier yield definitions over all verdicts, where flags add as integers."""
    agg = inspections.groupBy("Run_Number").agg(
        F.sum(F.col(FLAG).try_cast("int")).alias("_s"), F.count("Blanket_SEQ_NR").alias("_c")
    )
    ratio = F.try_divide(F.col("_s"), F.col("_c"))
    return agg.select(
        "Run_Number",
        ratio.try_cast("decimal(5,2)").alias("yield_decimal"),
        ratio.cast("float").alias("yield_float"),
        ratio.cast("double").alias("yield_double"),
        F.try_divide(F.col("_c"), F.col("_s")).cast("double").alias("yield_inverse"),
    )


def yield_with_units(inspections: DataFrame) -> DataFrame:
    """Each run's yield with its passed units; a run without one keeps a row of NULL unit columns."""
    y = run_yield(inspections).alias("y")
    g = good_units(inspections).alias("g")
    return y.join(g, F.col("y.Run_Number") == F.col("g.Run_Number"), "left").select(
        "y.Yield", *[F.col(f"g.{c}") for c in UNIT_COLUMNS]
    )


def units_with_yield(inspections: DataFrame) -> DataFrame:
    """Each passed unit with its run's yield: exactly one row per good unit row."""
    return good_units(inspections).join(run_yield(inspections), "Run_Number", "left").select(*UNIT_COLUMNS, "Yield")


def product_family_dim(
    inspections: DataFrame, rules: Sequence[tuple[str, str]] = FAMILY_RULES
) -> DataFrame:
    """Distinct engineering names with the family of the first matching rule; unknown names dropped."""
    names = inspections.select("Product_Engineering_Name").where(F.col("Product_Engineering_Name").isNotNull()).distinct()
    return names.withColumn("product", first_matching_label("Product_Engineering_Name", rules)).where(
        F.col("product").isNotNull()
    )


def units_with_family(
    inspections: DataFrame, rules: Sequence[tuple[str, str]] = FAMILY_RULES
) -> DataFrame:
    """Graded units tagged with their product family; units of unknown families removed.

    Equal to joining graded units to ``product_family_dim`` on the engineering name,
    but the rule is evaluated per row, so no join or shuffle is needed.
    """
    return (
        graded_units(inspections)
        .withColumn("product", first_matching_label("Product_Engineering_Name", rules))
        .where(F.col("product").isNotNull())
    )
