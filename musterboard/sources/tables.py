"""Schemas of the calendar tables and a reader that applies them.

Column names follow the scheduling database so an existing export loads
unchanged. Reading with an explicit schema skips inference and lets Parquet
push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, B, TS, L = T.StringType(), T.DateType(), T.BooleanType(), T.TimestampType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


SLOT_COLUMNS = ["region_schema", "ao_channel_id", "event_date", "event_time", "event_day_of_week",
                "event_type", "event_special", "event_recurring", "q_pax_id", "q_pax_name"]

SCHEMAS: dict[str, T.StructType] = {
    "venues": _schema(("ao_channel_id", S), ("region_schema", S), ("ao_display_name", S),
                      ("ao_location_subtitle", S)),
    "weekly_rules": _schema(("region_schema", S), ("ao_channel_id", S), ("event_day_of_week", S),
                            ("event_time", S), ("event_type", S)),
    "slots": _schema(("region_schema", S), ("ao_channel_id", S), ("event_date", D), ("event_time", S),
                     ("event_day_of_week", S), ("event_type", S), ("event_special", S),
                     ("event_recurring", B), ("q_pax_id", S), ("q_pax_name", S)),
    "rule_requests": _schema(("seq", L), ("requested_at", TS), ("region_schema", S), ("user_id", S),
                             ("ao_channel_id", S), ("event_day_of_week", S), ("event_time", S),
                             ("event_type", S), ("start_date", D)),
    "members": _schema(("user_id", S), ("display_name", S), ("real_name", S), ("is_admin", B),
                       ("is_site_lead", B), ("fetched_at", TS)),
    "interactions": _schema(("seq", L), ("user_id", S), ("region_schema", S), ("action_ts", TS),
                            ("received_at", TS), ("payload", S)),
    "week_snapshot_files": _schema(("region_schema", S), ("output_name", S), ("saved_at", TS),
                                   ("csv_text", S)),
    "grid_links": _schema(("region_schema", S), ("current_week_weinke", S), ("next_week_weinke", S)),
    "grid_uploads": _schema(("region_schema", S), ("output_name", S), ("uploaded_at", TS),
                            ("permalink_public", S)),
}

# The eleven columns of a saved week snapshot, in file order.
SNAPSHOT_COLUMNS = ["ao_channel_id", "event_date", "event_time", "event_day_of_week", "event_type",
                    "event_special", "event_recurring", "q_pax_id", "q_pax_name", "ao_display_name",
                    "ao_location_subtitle"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one calendar table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).slots``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
