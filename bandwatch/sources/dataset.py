"""A directory of telemetry tables, each stored as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bandwatch import schemas
from bandwatch.sources.files import stream_folder

# Topic prefix of the records in `sensor_records`.
SITE = "campus"

TABLE_SCHEMAS = {
    "sensor_records": schemas.RECORDS_SCHEMA,
    "alert_records": schemas.RECORDS_SCHEMA,
    "readings": schemas.READINGS_SCHEMA,
    "reading_history": schemas.READINGS_SCHEMA,
    "sensors": schemas.SENSORS_SCHEMA,
    "alert_rules": schemas.RULES_SCHEMA,
    "rule_files": schemas.RULE_FILES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return stream_folder(self.spark, self.path(table), TABLE_SCHEMAS[table])
