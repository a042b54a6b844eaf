"""The times at which a provider is due to be polled, as a stream.

Spark keeps the last due time that was dealt with in the checkpoint of the
query, so a job that restarts neither repeats a poll nor skips one. Register
the source once per session::

    spark.dataSource.register(Timetable)
    due = spark.readStream.format("timetable").option("first", "2026-03-01T00:09:00").option("every", "3600").load()
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class Polls(InputPartition):
    """The polls from ``low`` up to but not including ``high``."""

    def __init__(self, low: int, high: int) -> None:
        self.low, self.high = low, high


class Timetable(DataSource):
    """One row (poll_id, due_at) per due time; ``poll_id`` counts them from 0.

    Options: ``first``, the first due time (ISO, UTC unless it says otherwise);
    ``every``, the seconds between two; ``until``, a time after which nothing
    is due, if any.
    """

    @classmethod
    def name(cls) -> str:
        return "timetable"

    def schema(self) -> str:
        return "poll_id bigint, due_at timestamp"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TimetableReader(self.options)


def _moment(text: str) -> datetime:
    at = datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=timezone.utc)


class TimetableReader(DataSourceStreamReader):
    def __init__(self, options) -> None:
        self._first, self._every = _moment(options["first"]), float(options["every"])
        self._until = _moment(options["until"]).timestamp() if options.get("until") else float("inf")

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        passed = min(time.time(), self._until) - self._first.timestamp()
        return {"next": max(0, int(passed // self._every) + 1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [Polls(start["next"], end["next"])]

    def read(self, partition: Polls) -> Iterator[tuple]:
        for k in range(partition.low, partition.high):
            yield k, self._first + timedelta(seconds=k * self._every)
