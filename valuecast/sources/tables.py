"""Reading the input tables.

Tables are Parquet files named ``<name>.parquet`` under a folder the caller
passes in. Readers select only the columns a job needs so that Parquet column
pruning applies, and check that required columns exist with a usable type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the inputs: column name to Spark type.
SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "customers": {
        "customer_id": T.LongType(),
        "age": T.LongType(),
        "gender": T.StringType(),
        "state": T.StringType(),
        "annual_income": T.DoubleType(),
        "loyalty_tier": T.StringType(),
        "tenure_months": T.LongType(),
        "signup_date": T.DateType(),
        "updated_at": T.TimestampNTZType(),
    },
    "purchase_behavior": {
        "customer_id": T.LongType(),
        "avg_order_value": T.DoubleType(),
        "purchase_frequency": T.DoubleType(),
        "return_rate": T.DoubleType(),
        "monthly_customer_value": T.DoubleType(),
        "last_purchase_date": T.DateType(),
        "total_orders": T.LongType(),
        "updated_at": T.TimestampNTZType(),
        "loaded_at": T.TimestampNTZType(),
    },
    "prediction_log": {
        "prediction_id": T.LongType(),
        "customer_id": T.LongType(),
        "model_name": T.StringType(),
        "model_version": T.StringType(),
        "scored_at": T.TimestampNTZType(),
        "behavior_updated_at": T.TimestampNTZType(),
        "gender": T.StringType(),
        "loyalty_tier": T.StringType(),
        "age": T.LongType(),
        "annual_income": T.DoubleType(),
        "tenure_months": T.LongType(),
        "avg_order_value": T.DoubleType(),
        "purchase_frequency": T.DoubleType(),
        "return_rate": T.DoubleType(),
        "total_orders": T.LongType(),
        "days_since_last_purchase": T.LongType(),
        "prediction": T.DoubleType(),
        "monthly_customer_value": T.DoubleType(),
    },
    "model_versions": {
        "version_id": T.LongType(),
        "model_name": T.StringType(),
        "version_name": T.StringType(),
        "experiment_name": T.StringType(),
        "run_name": T.StringType(),
        "created_at": T.TimestampNTZType(),
        "params": T.MapType(T.StringType(), T.StringType()),
        "metrics": T.MapType(T.StringType(), T.DoubleType()),
    },
    "dataset_catalog": {
        "dataset_id": T.LongType(),
        "dataset_name": T.StringType(),
        "version_name": T.StringType(),
        "created_at": T.TimestampNTZType(),
        "row_count": T.LongType(),
        "location": T.StringType(),
    },
    "training_rows": {
        "dataset_id": T.LongType(),
        "customer_id": T.LongType(),
        "asof_date": T.TimestampNTZType(),
        "behavior_updated_at": T.TimestampNTZType(),
        "avg_order_value": T.DoubleType(),
        "purchase_frequency": T.DoubleType(),
        "monthly_customer_value": T.DoubleType(),
    },
    "subscribers": {
        "subscriber_id": T.LongType(),
        "age": T.LongType(),
        "gender": T.StringType(),
        "region": T.StringType(),
        "annual_income": T.DoubleType(),
        "plan_type": T.StringType(),
        "tenure_months": T.LongType(),
        "signup_date": T.DateType(),
        "contract_type": T.StringType(),
        "payment_method": T.StringType(),
        "monthly_charge": T.DoubleType(),
        "updated_at": T.TimestampNTZType(),
    },
    "usage_behavior": {
        "subscriber_id": T.LongType(),
        "avg_monthly_sessions": T.DoubleType(),
        "avg_session_duration": T.DoubleType(),
        "support_tickets": T.LongType(),
        "last_login_date": T.DateType(),
        "monthly_data_usage_gb": T.DoubleType(),
        "overage_charges": T.DoubleType(),
        "num_referrals": T.LongType(),
        "satisfaction_score": T.LongType(),
        "churned": T.LongType(),
        "updated_at": T.TimestampNTZType(),
    },
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampNTZType, T.TimestampType)


class SchemaError(ValueError):
    """A required input column is missing or has an unusable type."""


def _usable(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, _INTEGRAL):
        return isinstance(actual, _INTEGRAL)
    if isinstance(wanted, (T.DoubleType, T.FloatType)):
        return isinstance(actual, _NUMERIC)
    if isinstance(wanted, _TIMESTAMPS):
        return isinstance(actual, _TIMESTAMPS)
    return type(actual) is type(wanted) or actual == wanted


def check_columns(df: DataFrame, required: dict[str, T.DataType], table: str = "input") -> None:
    """Raise SchemaError unless every required column exists with a usable type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, wanted in required.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not _usable(fields[name], wanted):
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {wanted.simpleString()}")
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Check a table against its declared schema and cast columns to the declared types."""
    schema = SCHEMAS[table]
    wanted = {c: schema[c] for c in (columns or list(schema))}
    check_columns(df, wanted, table)
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[df[c] if fields[c] == t else df[c].cast(t).alias(c) for c, t in wanted.items()]
    )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table, keeping only ``columns`` (all declared columns by default)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        return conform(df, name, columns)
    return df.select(*columns) if columns else df
