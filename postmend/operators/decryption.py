"""Decrypting email values that look encrypted, once per distinct value.

Only values whose shape looks like ciphertext go to the decryption service,
and each distinct value is asked once: the flagged values are reduced to a
distinct set, answered by the service, and joined back.  A value the service
cannot decrypt (an HTTP error, a timeout, a reply without a value) is kept as
it is and the failure is named.

The service is pluggable.  ``RecordedDecryptions`` answers from a table of
recorded replies with a join; ``CallableDecryptionService`` calls a Python
function per value inside Arrow-batched tasks, one client per partition, and
``http_decryption_service`` builds one that POSTs to a real endpoint.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmend.functions.columns import looks_encrypted
from postmend.functions.json_text import is_object, member, parse_strict, strip_ws, variant_type

REPLY_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reply_body", T.StringType()),
])

PLAIN = "plain"
DECRYPTED = "decrypted"
KEPT = "kept"


def _variant_text(m: Column) -> Column:
    # A JSON string as its text, a JSON null as null, anything else as JSON.
    kind = variant_type(m)
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(m, "$", "string"))
        .when(kind == F.lit("VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(m))
    )


def read_reply(value: Column, http_status: Column, reply_body: Column) -> dict[str, Column]:
    """Read one decryption reply into ``ok``, ``decrypted`` and ``error``.

    A reply is usable when the status is 200 and the body is one JSON object
    with the key ``decrypted`` or ``data``.  ``decrypted`` wins when present,
    even when it is null.  Otherwise the input value is kept and ``error`` is
    ``timeout``, ``http_error``, ``not_json`` or ``no_value``.
    """
    body = parse_strict(strip_ws(reply_body))
    body_is_object = is_object(body)
    dec = member(body, "$.decrypted")
    data = member(body, "$.data")
    has_value = body_is_object & (dec.isNotNull() | data.isNotNull())
    ok = F.coalesce((http_status == F.lit(200)) & has_value, F.lit(False))
    chosen = F.when(dec.isNotNull(), _variant_text(dec)).otherwise(_variant_text(data))
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(http_status.isNull(), F.lit("timeout"))
        .when(http_status != F.lit(200), F.lit("http_error"))
        .when(~body_is_object, F.lit("not_json"))
        .otherwise(F.lit("no_value"))
    )
    return {"ok": ok, "decrypted": F.when(ok, chosen).otherwise(value), "error": error}


class RecordedDecryptions:
    """The decryption service stood in by recorded replies.

    ``replies`` has the columns ``cipher_text``, ``http_status`` and
    ``reply_body``; the reply for a value is the row whose ``cipher_text``
    equals it exactly, and a value with no row is a failed call.
    """

    remote = False

    def __init__(self, replies: DataFrame):
        self._replies = replies.select(
            F.col("cipher_text").alias("value"), "http_status", "reply_body"
        )

    def answer(self, values: DataFrame) -> DataFrame:
        return values.join(self._replies, "value", "left")


class CallableDecryptionService:
    """Calls ``make_client()(value) -> (http_status, reply_body)`` per value.

    ``make_client`` runs once per partition, so a connection pool is shared by
    all calls of a task.  A raised exception counts as a timeout (no status).
    ``partitions`` bounds the number of concurrent callers.
    """

    remote = True

    def __init__(self, make_client: Callable[[], Callable[[str], tuple]], partitions: int = 8):
        self.make_client = make_client
        self.partitions = partitions

    def answer(self, values: DataFrame) -> DataFrame:
        make_client = self.make_client

        def call(batches):
            client = make_client()
            for pdf in batches:
                statuses, bodies = [], []
                for v in pdf["value"]:
                    try:
                        status, body = client(v)
                    except Exception:
                        status, body = None, None
                    statuses.append(status)
                    bodies.append(body)
                yield pd.DataFrame({
                    "value": pdf["value"],
                    "http_status": pd.array(statuses, dtype="Int32"),
                    "reply_body": pd.Series(bodies, dtype="object"),
                })

        return values.repartition(self.partitions).mapInPandas(call, REPLY_SCHEMA)


def http_decryption_service(url: str, username: str, password: str, timeout: float = 10.0,
                            verify: bool | str = True, partitions: int = 8) -> CallableDecryptionService:
    """A service that POSTs ``{"data": value}`` with Basic auth to ``url``."""

    def make_client():
        import requests

        session = requests.Session()
        session.auth = (username, password)

        def call(value: str):
            reply = session.post(url, json={"data": value}, timeout=timeout, verify=verify)
            return reply.status_code, reply.text

        return call

    return CallableDecryptionService(make_client, partitions)


def flagged_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column`` that look encrypted, as ``value``."""
    return df.where(looks_encrypted(column)).select(F.col(column).alias("value")).distinct()


def decryption_lookup(df: DataFrame, column: str, service) -> DataFrame:
    """One row per distinct flagged value with the service's reply read out."""
    replies = service.answer(flagged_values(df, column))
    read = read_reply(F.col("value"), F.col("http_status"), F.col("reply_body"))
    return replies.select(
        "value", "http_status", read["ok"].alias("ok"),
        read["decrypted"].alias("decrypted"), read["error"].alias("error"),
    )


def materialize_lookup(lookup: DataFrame, path: str | None) -> DataFrame:
    """Fix the answers of a remote service so each value is asked only once.

    With a path the lookup is written there and read back; without one it is
    checkpointed to the shared checkpoint folder.
    """
    if path is not None:
        lookup.write.mode("overwrite").parquet(path)
        return lookup.sparkSession.read.parquet(path)
    from postmend.session import checkpoint_root

    checkpoint_root(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


def apply_lookup(df: DataFrame, column: str, lookup: DataFrame,
                 out_col: str = "customer_email", status_col: str = "decrypt_status") -> DataFrame:
    """Join decrypted values back onto every row of ``df``.

    Unflagged values pass through as ``plain``; flagged values become the
    decrypted value (``decrypted``, possibly null) or stay as they are
    (``kept``).  The join is planned by Catalyst; adaptive execution turns it
    into a broadcast when the lookup proves small at run time.  Unflagged rows get
    a second key that matches nothing, so that null and frequent plain values are
    spread over all tasks instead of meeting in one.
    """
    flag = looks_encrypted(column)
    apart = F.when(flag, F.lit(0)).otherwise(F.lit(1) + F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000)))
    lk = lookup.select(
        F.lit(0).cast("long").alias("_lk_apart"),
        F.col("value").alias("_lk_value"), F.col("ok").alias("_lk_ok"),
        F.col("decrypted").alias("_lk_decrypted"),
    )
    joined = df.withColumn("_apart", apart.cast("long")).join(
        lk, (F.col(column) == F.col("_lk_value")) & (F.col("_apart") == F.col("_lk_apart")), "left")
    ok = F.coalesce(F.col("_lk_ok"), F.lit(False))
    return joined.withColumn(
        out_col, F.when(~flag, F.col(column)).when(ok, F.col("_lk_decrypted")).otherwise(F.col(column))
    ).withColumn(
        status_col, F.when(~flag, F.lit(PLAIN)).when(ok, F.lit(DECRYPTED)).otherwise(F.lit(KEPT))
    ).drop("_apart", "_lk_apart", "_lk_value", "_lk_ok", "_lk_decrypted")


def decrypt_column(df: DataFrame, column: str, service, lookup_path: str | None = None,
                   out_col: str = "customer_email", status_col: str = "decrypt_status") -> DataFrame:
    """Decrypt ``column`` of ``df``, asking ``service`` once per distinct flagged value."""
    lookup = decryption_lookup(df, column, service)
    if service.remote or lookup_path is not None:
        lookup = materialize_lookup(lookup, lookup_path)
    return apply_lookup(df, column, lookup, out_col, status_col)
