"""Protection of customer identity columns in the replacement extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators import protect
from presswork.sources.extracts import read_declared

KEY_CONF = "presswork.encryption.key"


def column_key(spark: SparkSession) -> bytes:
    """The 32-byte key from ``presswork.encryption.key`` (hex); without one nothing could be restored."""
    hex_key = spark.conf.get(KEY_CONF, None)
    if not hex_key:
        raise ValueError(f"pass a key or set {KEY_CONF}")
    return bytes.fromhex(hex_key)


def encrypt_columns(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Replacements with customer name and end-user code encrypted; other columns unchanged."""
    df = read_declared(spark, source_dir, "field_replacements")
    return protect.encrypt_columns(df, protect.CUSTOMER_COLUMNS, key or column_key(spark))
