"""Topic names. Each site has one readings topic, plus one alert topic per route."""

import functools
import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column

from bandwatch.schemas import HUMIDITY, METRICS, TEMPERATURE

COMBINED_ROUTE = "output"

# Maps each route to the metrics whose bands trigger alerts on it.
ROUTE_METRICS = {
    COMBINED_ROUTE: METRICS,
    "temperature": (TEMPERATURE,),
    "humidity": (HUMIDITY,),
}
ROUTES = tuple(ROUTE_METRICS)


def sensor_topic(site: str) -> str:
    return f"{site}_building_sensors"


def alert_topic_suffix(route: str) -> str:
    return f"_{route}_alerts"


def alert_topic(site: str, route: str) -> str:
    return site + alert_topic_suffix(route)


@dataclass(frozen=True)
class Subscription:
    """The topics to consume, matched by exact name (`names`) or by suffix (`endings`)."""

    names: tuple[str, ...] = ()
    endings: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.names and not self.endings:
            raise ValueError("a subscription needs at least one topic name or ending")

    @classmethod
    def to_readings(cls, site: str) -> "Subscription":
        return cls(names=(sensor_topic(site),))

    @classmethod
    def to_alerts(
        cls, site: str | None = None, routes: Iterable[str] = ROUTES
    ) -> "Subscription":
        """Create a subscription to the alert topics of `site`, or of all sites if it is None."""
        if site is None:
            return cls(endings=tuple(alert_topic_suffix(route) for route in routes))
        return cls(names=tuple(alert_topic(site, route) for route in routes))

    @property
    def pattern(self) -> str:
        """A regular expression that matches the full name of each subscribed topic."""
        return "|".join(
            [re.escape(name) for name in self.names]
            + [".*" + re.escape(suffix) for suffix in self.endings]
        )

    def covers(self, topic: Column) -> Column:
        """Return a predicate that matches subscribed topics and can be pushed down to Parquet."""
        predicates = [topic == name for name in self.names] + [
            topic.endswith(suffix) for suffix in self.endings
        ]
        return functools.reduce(operator.or_, predicates)
