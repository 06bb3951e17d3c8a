"""Build an ingest run and a report request from a JSON settings file.

    {
      "ingest": {"tickers": ["ABC", "XYZ"], "start_date": null, "end_date": null, "interval": "1d"},
      "query": {"tickers": null, "default_ticker": "XYZ", "start_date": "2024-01-01", "windows": "1w:7,1m:30"}
    }

A query without tickers falls back to `default_ticker`, then to the first ingest ticker.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.runs import resolve_runs
from candlemill.schemas import INGEST_RUNS, REPORT_REQUESTS

_VALIDATION_MESSAGES = {
    "bad_range": "the ingest start_date must be earlier than its end_date",
    "no_tickers": "at least one ticker must be configured for ingest",
}


@dataclass(frozen=True)
class Settings:
    """Ingest and query settings. `now` (UTC) is both the start time of a new run and the request timestamp."""

    ingest: dict
    query: dict
    now: datetime

    @classmethod
    def load(cls, path: str, now: datetime | None = None) -> Settings:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        now = now or datetime.now(UTC).replace(tzinfo=None)
        return cls(config.get("ingest") or {}, config.get("query") or {}, now)

    @property
    def tickers(self) -> list[str]:
        return [
            ticker for ticker in self.ingest.get("tickers") or [] if ticker is not None
        ]

    @property
    def default_ticker(self) -> str:
        for ticker in (self.query.get("default_ticker"), *self.tickers):
            if ticker is not None:
                return ticker
        raise ValueError("the settings name no ticker to query")

    @property
    def query_tickers(self) -> list[str]:
        return self.query.get("tickers") or [self.default_ticker]

    @property
    def query_limits(self) -> list[date | None]:
        return _parse_date_range(self.query)

    def runs(self, spark: SparkSession, name: str | None = None) -> DataFrame:
        """Return the ingest run. Raise ValueError if it is invalid, whereas invalid runs in a table are skipped.

        The run ID is a hash of the ingest settings and `name` (default: today's date), so commands given the
        same settings and name operate on the same run.
        """
        hash_input = json.dumps(
            [name or str(self.now.date()), self.ingest], sort_keys=True
        )
        run_id = int.from_bytes(hashlib.sha256(hash_input.encode()).digest()[:8]) >> 1
        run = (
            run_id,
            self.now,
            self.tickers,
            *_parse_date_range(self.ingest),
            self.ingest.get("interval"),
        )
        runs = spark.createDataFrame([run], INGEST_RUNS)
        status = resolve_runs(runs).first().status
        if status != "ok":
            raise ValueError(_VALIDATION_MESSAGES[status])
        return runs

    def requests(self, spark: SparkSession) -> DataFrame:
        request_id = int(f"{self.now:%Y%m%d%H%M%S}")
        request = (
            request_id,
            self.now,
            self.query_tickers,
            *self.query_limits,
            self.query.get("windows"),
        )
        return spark.createDataFrame([request], REPORT_REQUESTS)


def _parse_date_range(section: dict) -> list[date | None]:
    date_strings = section.get("start_date"), section.get("end_date")
    return [date.fromisoformat(value[:10]) if value else None for value in date_strings]
