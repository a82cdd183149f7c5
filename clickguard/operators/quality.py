"""Data-quality views over decoded click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.schemas import ACCESS_LOG_KEY


def decode_error_counts(decoded: DataFrame) -> DataFrame:
    """One row of counts over decoded messages.

    ``decoded`` has the event columns plus ``client_id`` (the cleaned key).
    Counts: all messages, those that decoded to nothing, those with fields
    but no time, those whose key names another address than the payload, and
    those without a key.
    """
    fields = ["url", "ip", "event_type"]
    all_null = F.col("event_time").isNull() & F.coalesce(*[F.col(c) for c in fields]).isNull()
    some_field = F.coalesce(*[F.col(c).cast("string") for c in fields]).isNotNull()
    return decoded.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(all_null).alias("n_unparsed"),
        F.count_if(F.col("event_time").isNull() & some_field).alias("n_null_time"),
        F.count_if(
            F.col("client_id").isNotNull() & F.col("ip").isNotNull() & (F.col("client_id") != F.col("ip"))
        ).alias("n_key_mismatch"),
        F.count_if(F.col("client_id").isNull()).alias("n_null_key"),
    )


def _has_key(key: tuple[str, ...]) -> F.Column:
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_rejects(
    events: DataFrame, key: tuple[str, ...] = ACCESS_LOG_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split events into (accepted, rejected): rejected ones miss a key field.

    Empty strings are values, not nulls.
    """
    ok = _has_key(key)
    return events.where(ok), events.where(~ok)
