"""Typed scans of the input tables.

Every reader declares its schema instead of inferring it, so a changed file fails loudly and the
scan never needs an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CREDIT_FEATURES = [f"x{i:03d}" for i in range(1, 49)]

SCHEMAS: dict[str, T.StructType] = {
    "demand_daily": _schema(
        ("product_id", _L), ("store_id", _L), ("date", _S), ("is_sale_day", _I),
        ("label", _D), ("loaded_at", T.TimestampType()),
    ),
    "monthly_orders": _schema(
        ("product_id", _L), ("year", _I), ("month", _I), ("type", _S), ("order", _D),
        ("start_stock", _D), ("end_stock", _D),
    ),
    "demand_requests": _schema(("month", _S), ("product_id", _L), ("label", _D)),
    "item_sales": _schema(
        ("item_id", _S), ("ts", _S), ("sales", _D), ("views", _D), ("conversion_rate", _D),
        ("videos", _D), ("streams", _D), ("video_sales", _D), ("stream_sales", _D),
        ("video_hosts", _D), ("stream_hosts", _D),
    ),
    "sensor_readings": _schema(("session_id", _L), ("rank", _I), ("pm", _D)),
    "session_routes": _schema(("session_id", _L), ("ar_order", _I), ("route", _S)),
    "telecom_customers": _schema(
        ("customer_id", _L), ("churned", _I), ("tenure_months", _I), ("contract_type", _I),
        ("payment_code", _I), ("monthly_fee", _D), ("total_fee", _D), ("local_calls", _D),
        ("long_calls", _D), ("data_mb", _D), ("sms_count", _D), ("complaints", _I),
        ("arrears_months", _I), ("age", _I), ("gender", _I), ("is_vip", _I), ("family_lines", _I),
    ),
    "credit_applicants": _schema(("applicant_id", _L), *[(c, _D) for c in CREDIT_FEATURES], ("score", _D)),
    "holiday_calendar": _schema(("holiday_date", T.DateType()), ("holiday_name", _S), ("kind", _S)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``{folder}/{name}.parquet`` with its declared schema (inferred only for unknown tables)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
