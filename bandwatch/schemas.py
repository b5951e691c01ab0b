"""Metric definitions and table schemas shared across jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """A sensor metric with its valid range and column names."""

    name: str
    short: str
    lowest: int
    highest: int

    @property
    def mean(self) -> str:
        return f"avg_{self.short}"

    @property
    def total(self) -> str:
        return f"sum_{self.short}"

    @property
    def count(self) -> str:
        return f"n_{self.short}"

    @property
    def band_min(self) -> str:
        return f"{self.name}_min"

    @property
    def band_max(self) -> str:
        return f"{self.name}_max"


TEMPERATURE = Metric("temperature", "temp", -100, 100)
HUMIDITY = Metric("humidity", "hum", 20, 100)
METRICS = (TEMPERATURE, HUMIDITY)

# Sentinel value that marks an unused bound in a rule file.
UNUSED_BOUND = -999

# Rule file columns and serialized alert fields. The order of both is fixed.
BOUND_COLUMNS = ("humidity_min", "humidity_max", "temperature_min", "temperature_max")
RULE_COLUMNS = ("id", *BOUND_COLUMNS, "code", "message")
ALERT_COLUMNS = ("win_start", "win_end", "avg_temp", "avg_hum", "code", "message")

READING_COLUMNS = ("id", "temperature", "humidity", "event_time")
POSITION_COLUMNS = ("topic", "partition_no", "log_offset")

RECORDS_SCHEMA = (
    "record_key BINARY, record_value BINARY, topic STRING, partition_no INT, "
    "log_offset BIGINT, arrived_at TIMESTAMP"
)
READINGS_SCHEMA = (
    "sensor_id BIGINT, temperature INT, humidity INT, event_time TIMESTAMP"
)
RULES_SCHEMA = (
    "id BIGINT, humidity_min INT, humidity_max INT, temperature_min INT, temperature_max INT, "
    "code INT, message STRING"
)
RULE_FILES_SCHEMA = "revision BIGINT, effective_from TIMESTAMP, csv_text STRING"
SENSORS_SCHEMA = (
    "sensor_id BIGINT, building_id BIGINT, model STRING, installed_at TIMESTAMP"
)
