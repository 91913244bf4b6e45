"""Learning which encrypted-looking values are real ciphertext.

The shape rule flags ordinary words such as ``test`` or ``abc`` along with
real ciphertext, and every flagged value costs a call to the decryption
service.  The recorded replies say which flagged values the service could
decrypt (label 1) and which it refused as not ciphertext, a 4xx answer
(label 0); 5xx answers, timeouts and unreadable bodies say nothing about
the value and stay unlabelled.  A logistic regression on shape features,
trained with Spark ML (distributed gradient steps over the partitions), then
scores every flagged value, so values predicted not to be ciphertext can be
kept as they are without a call.

Labelled values are split into training and held-out sets by a hash of the
value, so the split is stable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmend.functions.columns import is_base64, is_hex, looks_encrypted
from postmend.operators.decryption import read_reply

FEATURES = (
    "f_length", "f_log_length", "f_len_mod4_zero", "f_base64", "f_hex", "f_padding",
    "f_digit_share", "f_upper_share", "f_lower_share", "f_symbol_share",
)

# One labelled value in this many goes to the held-out set.
HOLDOUT_BUCKETS = 5


def _share(value: F.Column, pattern: str) -> F.Column:
    n = F.length(value)
    kept = F.length(F.regexp_replace(value, pattern, ""))
    return (n - kept) / F.greatest(n, F.lit(1))


def shape_features(value: F.Column) -> dict[str, F.Column]:
    """Numeric features of a value's shape, all built-in expressions."""
    n = F.length(value).cast("double")
    return {
        "f_length": n,
        "f_log_length": F.log1p(n),
        "f_len_mod4_zero": (F.length(value) % 4 == 0).cast("double"),
        "f_base64": is_base64(value).cast("double"),
        "f_hex": is_hex(value).cast("double"),
        "f_padding": (F.length(value) - F.length(F.regexp_replace(value, "=", ""))).cast("double"),
        "f_digit_share": _share(value, "[0-9]"),
        "f_upper_share": _share(value, "[A-Z]"),
        "f_lower_share": _share(value, "[a-z]"),
        "f_symbol_share": _share(value, "[+/=]"),
    }


def labelled_values(payments: DataFrame, replies: DataFrame, column: str = "email_adrs") -> DataFrame:
    """Distinct flagged values with their row count, features and label (null if unknown)."""
    flagged = payments.where(looks_encrypted(column)).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    read = read_reply(F.col("cipher_text"), F.col("http_status"), F.col("reply_body"))
    label = (
        F.when(read["ok"], F.lit(1.0))
        .when(F.col("http_status").between(400, 499), F.lit(0.0))
    )
    labels = replies.select(F.col("cipher_text").alias("value"), label.alias("label"))
    joined = flagged.join(labels, "value", "left")
    feats = shape_features(F.col("value"))
    held_out = F.pmod(F.xxhash64("value"), F.lit(HOLDOUT_BUCKETS)) == 0
    return joined.select(
        "value", "rows", "label", *[c.alias(name) for name, c in feats.items()],
        (F.col("label").isNotNull() & held_out).alias("held_out"),
    )


def train_and_score(values: DataFrame, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Fit on labelled, not held-out values; score every value.

    Returns the values with ``probability`` (of being ciphertext) and
    ``predicted_ciphertext``.  If the training set holds a single class the
    model predicts that class for every value.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features").transform(values)
    train = assembled.where(F.col("label").isNotNull() & ~F.col("held_out"))
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(classes) < 2:
        only = classes[0] if classes else 1.0
        return values.withColumn("probability", F.lit(float(only))).withColumn(
            "predicted_ciphertext", F.lit(only == 1.0)
        )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label").fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assembled))
    return scored.select(
        *values.columns,
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted_ciphertext"),
    )
