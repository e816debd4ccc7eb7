"""Splitting and preparing raw sensor readings for training and serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sensor_risk.functions.columns import (
    above_threshold, encode_type_default, encode_type_strict, sanitize_name)
from sensor_risk.schemas import FAILURE_FLAGS, FEATURES, INT_FEATURES, LABEL, RAW_SENSORS

SPLIT_NAMES = ("train", "test", "stream")
LEAKY_COLUMNS = ["udi", "product_id", "type"] + FAILURE_FLAGS


def split_hash(key: Column, seed: int = 20, modulus: int = 10000) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an integer, modulo ``modulus``.

    A pure function of the key: a row's split never depends on other rows or
    on partitioning, and repeated keys always land in the same set.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(modulus))


def assign_split(df: DataFrame, key: str = "udi", seed: int = 20,
                 fractions: tuple = (0.7, 0.15), names: tuple = SPLIT_NAMES,
                 out: str = "split") -> DataFrame:
    """Add a train/test/stream label by a seeded hash of ``key`` (shares 70/15/15)."""
    modulus = 10000
    h = split_hash(F.col(key), seed, modulus)
    cut1 = round(fractions[0] * modulus)
    cut2 = round((fractions[0] + fractions[1]) * modulus)
    label = (F.when(h < cut1, F.lit(names[0]))
             .when(h < cut2, F.lit(names[1]))
             .otherwise(F.lit(names[2])))
    return df.withColumn(out, label)


def readings_in_split(readings: DataFrame, split: str, key: str = "udi",
                      seed: int = 20) -> DataFrame:
    """Rows of one split, without materialising the others."""
    return assign_split(readings, key, seed).where(F.col("split") == split).drop("split")


def reject_reason(type_col: str = "type", label_col: str | None = "machine_failure") -> Column:
    """Why a raw reading cannot be prepared, or null when it can."""
    sensors_ok = None
    for raw in RAW_SENSORS.values():
        c = F.col(raw)
        ok = c.isNotNull() & ~F.isnan(c)
        sensors_ok = ok if sensors_ok is None else sensors_ok & ok
    reason = F.when(~F.coalesce(F.col(type_col).isin("L", "M", "H"), F.lit(False)),
                    F.lit("bad_type"))
    reason = reason.when(~sensors_ok, F.lit("bad_sensor"))
    if label_col is not None:
        reason = reason.when(F.col(label_col).isNull(), F.lit("missing_label"))
    return reason


def accepted_condition(type_col: str = "type", label_col: str | None = "machine_failure") -> Column:
    """The same rule as ``reject_reason(...) is null``, written as a conjunction
    so that its null and membership tests reach the Parquet scan."""
    cond = F.col(type_col).isin("L", "M", "H")
    for raw in RAW_SENSORS.values():
        cond = cond & F.col(raw).isNotNull() & ~F.isnan(F.col(raw))
    if label_col is not None:
        cond = cond & F.col(label_col).isNotNull()
    return cond


def prepared_columns(label_col: str | None = "machine_failure") -> list:
    cols = [F.col("udi").alias("UDI")]
    for name in FEATURES[:-1]:
        kind = "int" if name in INT_FEATURES else "double"
        cols.append(F.col(RAW_SENSORS[name]).cast(kind).alias(name))
    cols.append(encode_type_default(F.col("type")).alias("Type_encoded"))
    if label_col is not None:
        cols.append(F.col(label_col).cast("int").alias(LABEL))
    return cols


def prepare_with_reasons(readings: DataFrame) -> DataFrame:
    """Every reading with its prepared features and a ``reject_reason``."""
    label = "machine_failure" if "machine_failure" in readings.columns else None
    return readings.select(*prepared_columns(label), reject_reason(label_col=label).alias("reject_reason"))


def prepare_training_data(readings: DataFrame) -> DataFrame:
    """Accepted readings as the six named features and the integer label.

    Accepted: type exactly L, M or H; the five sensors present and not NaN;
    the label present. Product id, type, time and failure-mode flags are
    dropped, so the label cannot leak into the features.
    """
    label = "machine_failure" if "machine_failure" in readings.columns else None
    return readings.where(accepted_condition(label_col=label)).select(*prepared_columns(label))


def quarantine(readings: DataFrame) -> DataFrame:
    """Readings that cannot be prepared: udi and the reason."""
    label = "machine_failure" if "machine_failure" in readings.columns else None
    reason = reject_reason(label_col=label)
    return readings.where(reason.isNotNull()).select("udi", reason.alias("reason"))


def encode_type_ordinal(df: DataFrame, col: str = "type", out: str = "Type_encoded") -> DataFrame:
    """L=0, M=1, H=2; the query fails on the first other value (null included)."""
    return df.withColumn(out, encode_type_strict(F.col(col)))


def encode_type_with_default(df: DataFrame, col: str = "type", out: str = "Type_encoded",
                             default: int = 0) -> DataFrame:
    """L=0, M=1, H=2; anything else, null included, gives ``default``."""
    return df.withColumn(out, encode_type_default(F.col(col), default))


def label_encode(df: DataFrame, col: str = "type", out: str = "Type_code") -> DataFrame:
    """Codes are the positions of the sorted distinct non-null values.

    The distinct values of a category column are few; they are ranked in one
    small window and joined back (broadcast chosen by the optimizer at
    runtime from their measured size).
    """
    codes = (df.select(F.col(col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
             .withColumn(out, (F.row_number().over(Window.orderBy("_value")) - 1).cast("int")))
    return df.join(codes, df[col] == codes["_value"], "left").drop("_value")


def drop_columns(df: DataFrame, cols: list = LEAKY_COLUMNS) -> DataFrame:
    """Drop the listed columns by exact name, ignoring absent ones."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to model-safe names; values and order are unchanged."""
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def split_label(df: DataFrame, target: str = LABEL, key: str = "UDI") -> DataFrame:
    """Feature array in fixed order and the integer label (null when absent).

    With duplicate label columns the first one is used.
    """
    names = list(df.columns)
    renamed = []
    for i, name in enumerate(names):
        renamed.append(name if names.index(name) == i else f"{name}__dup{i}")
    frame = df.toDF(*renamed)
    label = F.col(target).cast("int") if target in renamed else F.lit(None).cast("int")
    features = F.array(*[F.col(c).cast("double") for c in FEATURES])
    cols = ([F.col(key)] if key in renamed else []) + [features.alias("features"), label.alias("label")]
    return frame.select(*cols)


def cast_categorical(df: DataFrame, cols: list | None = None, values: tuple = ("0", "1")) -> DataFrame:
    """Attach nominal column metadata to the label and failure flags."""
    cols = cols if cols is not None else ["machine_failure"] + FAILURE_FLAGS
    out = df
    for c in cols:
        if c in out.columns:
            meta = {"ml_attr": {"type": "nominal", "name": c, "vals": list(values)}}
            out = out.withMetadata(c, meta)
    return out


def to_sensor_messages(df: DataFrame) -> DataFrame:
    """The seven typed fields of a sensor message for each reading.

    A sensor column the table lacks gives 0 in every row; nulls stay null.
    """
    cols = [F.col("udi").cast("bigint").alias("UDI")]
    for name in FEATURES[:-1]:
        kind = "int" if name in INT_FEATURES else "double"
        raw = RAW_SENSORS[name]
        value = F.col(raw) if raw in df.columns else F.lit(0)
        cols.append(value.cast(kind).alias(name))
    type_col = F.col("type") if "type" in df.columns else F.lit(None).cast("string")
    cols.append(encode_type_default(type_col).alias("Type_encoded"))
    return df.select(*cols)


def apply_threshold(df: DataFrame, threshold: float = 0.5, prob: str = "probability",
                    out: str = "prediction") -> DataFrame:
    """1 when the probability is strictly above the threshold, else 0 (NaN gives 0)."""
    return df.withColumn(out, above_threshold(F.col(prob), threshold))


def prediction_records(df: DataFrame, id_col: str = "UDI", model_version: str = "Production",
                       keep: list | None = None) -> DataFrame:
    """The five-field prediction record; the threshold uses the unrounded value."""
    keep = keep or []
    return df.select(
        *[F.col(c) for c in keep],
        F.coalesce(F.col(id_col).cast("string"), F.lit("Unknown")).alias("input_id"),
        F.col("prediction").cast("int").alias("prediction"),
        F.round(F.col("probability"), 4).alias("probability"),
        F.when(F.col("prediction") == 1, F.lit("Danger")).otherwise(F.lit("Normal")).alias("status"),
        F.lit(model_version).alias("model_version"),
    )
