"""Column protection with AES-GCM through Spark's built-in ``aes_encrypt``/``aes_decrypt``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ("Customer_Name", "End_User_Code")


def _key(df: DataFrame, key: bytes) -> Column:
    """The key as a subquery over a one-row table, so that no query plan or event log shows it."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return df.sparkSession.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes) -> DataFrame:
    """Replace ``cols`` by binary AES-GCM ciphertexts (a fresh IV per value); NULL stays NULL."""
    k = _key(df, key)
    return df.withColumns({c: F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM")) for c in cols})


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes) -> DataFrame:
    """Restore text from ``encrypt_columns`` output; a wrong key fails the authentication check."""
    k = _key(df, key)
    return df.withColumns({c: F.aes_decrypt(F.col(c), k, F.lit("GCM")).cast("string") for c in cols})
