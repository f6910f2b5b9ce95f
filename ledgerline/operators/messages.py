"""Outbound messages built from due ledger rows, and their delivery.

Messages are plain columns plus a JSON body, so an outbox is an ordinary
table: it can be written, inspected and replayed. Delivery runs on the
executors through ``mapInPandas``; the caller supplies the ``send`` function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.operators.filters import due_predicate

_JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def base64_to_hex(col: str) -> F.Column:
    """Lower-case hex of the bytes a base64 text encodes ('hash' gives '85ab21')."""
    return F.lower(F.hex(F.try_to_binary(F.col(col), F.lit("base64"))))


def file_ready_outbox(
    ledger: DataFrame,
    as_of: datetime = settings.DEFAULT_AS_OF,
    information_type: str = settings.INFORMATION_TYPE,
    recipient_or_sender: str = settings.RECIPIENT_OR_SENDER,
    location_prefix: str = settings.LOCATION_PREFIX,
) -> DataFrame:
    """One file-ready message per due Submitted row."""
    due = ledger.where((F.col("status") == F.lit(settings.SUBMITTED)) & due_predicate(as_of))
    return due.select(
        "correlation_id",
        F.lit(information_type).alias("information_type"),
        F.lit(recipient_or_sender).alias("recipient_or_sender"),
        F.concat(F.col("correlation_id"), F.lit(".zip")).alias("name"),
        F.concat(F.lit(location_prefix), F.col("object_summary.location")).alias("location"),
        F.lit("md5").alias("checksum_algorithm"),
        base64_to_hex("object_summary.content_md5").alias("checksum_value"),
        F.col("object_summary.content_length").alias("size"),
        F.array().cast(T.ArrayType(T.StringType())).alias("properties"),
    )


def file_ready_json(outbox: DataFrame) -> DataFrame:
    """The wire form of each file-ready message."""
    body = F.struct(
        F.col("information_type").alias("informationType"),
        F.struct(
            F.col("recipient_or_sender").alias("recipientOrSender"),
            F.col("name").alias("name"),
            F.col("location").alias("location"),
            F.struct(F.col("checksum_algorithm").alias("algorithm"), F.col("checksum_value").alias("value")).alias("checksum"),
            F.col("size").alias("size"),
            F.col("properties").alias("properties"),
        ).alias("file"),
        F.struct(F.col("correlation_id").alias("correlationID")).alias("audit"),
    )
    return outbox.select("correlation_id", F.to_json(body).alias("body"))


def callback_outbox(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One callback per due Processed or Failed row, addressed to its owner.

    The message carries the row's status as it is, never ``Completed``; null
    failure fields are left out of the body.
    """
    due = ledger.where(F.col("status").isin(settings.PROCESSED, settings.FAILED) & due_predicate(as_of))
    body = F.struct(
        F.col("id").alias("id"),
        F.col("status").alias("status"),
        F.struct(
            F.col("object_summary.location").alias("location"),
            F.col("object_summary.content_length").alias("contentLength"),
            F.col("object_summary.content_md5").alias("contentMd5"),
            F.struct(F.struct(F.unix_millis("object_summary.last_modified").cast("string").alias("$numberLong")).alias("$date")).alias("lastModified"),
        ).alias("objectSummary"),
        F.col("failure_type").alias("failureType"),
        F.col("failure_reason").alias("failureReason"),
    )
    return due.select(
        "correlation_id",
        "owner",
        "status",
        F.col("callback_url").alias("url"),
        F.to_json(body, _JSON_TIME).alias("body"),
    )


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("correlation_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_status", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

Send = Callable[[pd.DataFrame], pd.DataFrame]


def deliver(outbox: DataFrame, channel: str, send: Send, attempted_at: datetime) -> DataFrame:
    """Send every message of an outbox and record one outcome per message.

    ``send`` receives one outbox row as a pandas frame and returns a frame with
    its ``response_code`` (nullable) and ``error``. An exception from ``send``
    marks that message as failed, with its text, and no other. Delivery is at
    least once: store the outcomes before using them, or a recomputation
    sends again.
    """
    status_col = "status" if "status" in outbox.columns else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for i in range(len(batch)):
                try:
                    answer = send(batch.iloc[[i]]).iloc[0]
                    answers.append((answer["response_code"], answer["error"]))
                except Exception as exc:  # a transport failure fails the message, not the job
                    answers.append((None, str(exc)))
            codes = pd.Series([code for code, _ in answers], dtype="Int32")
            errors = pd.Series([error for _, error in answers], dtype=object)
            yield pd.DataFrame(
                {
                    "correlation_id": batch["correlation_id"].values,
                    "channel": channel,
                    "sent_status": batch[status_col].values if status_col else settings.SUBMITTED,
                    "attempted_at": pd.Timestamp(attempted_at).tz_convert("UTC").tz_localize(None)
                    if pd.Timestamp(attempted_at).tzinfo
                    else pd.Timestamp(attempted_at),
                    "response_code": codes.values,
                    "error": errors.values,
                }
            )

    return outbox.mapInPandas(run, OUTCOME_SCHEMA)
