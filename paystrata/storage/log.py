"""Append-only JSON Lines logs that support concurrent writers."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame

from paystrata.operators.schema import (
    Fields,
    to_ddl,
    create_literal_df,
    align_to_schema,
)
from paystrata.storage.files import Location

logger = logging.getLogger(__name__)

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_json_lines(location: Location, fields: Fields) -> DataFrame:
    """Recursively read the JSON records in a directory. Return an empty DataFrame if it does not exist."""
    if not location.exists():
        return create_literal_df(location.spark, [], fields)
    return location.spark.read.json(
        location.path, to_ddl(fields), mode="FAILFAST", recursiveFileLookup=True
    )


class Log:
    """A best-effort log. Entries describe completed work, so write failures are logged but never raised."""

    def __init__(self, location: Location, fields: Fields):
        self.location = location
        self.fields = fields

    def add(self, *entries: Mapping, once: str | None = None) -> bool:
        """Append a few entries as one small file without running a Spark job. Return True on success.

        ``once`` is an idempotency key: only the first call with a given key writes.
        """
        filename = (
            f"{uuid4().hex if once is None else sha256(once.encode()).hexdigest()}.json"
        )
        lines = (
            json.dumps({name: entry.get(name) for name in self.fields}, default=str)
            for entry in entries
        )
        return self._attempt(
            lambda: (self.location / filename).exists()
            or self.location.create(filename, "\n".join(lines))
        )

    def extend(self, df: DataFrame) -> bool:
        """Append a DataFrame of any size with a Spark write. Return True on success."""
        writer = align_to_schema(df, self.fields).write.option(
            "timestampNTZFormat", MICROSECOND_FORMAT
        )
        return self._attempt(lambda: writer.json((self.location / uuid4().hex).path))

    def read(self) -> DataFrame:
        return read_json_lines(self.location, self.fields)

    def _attempt(self, write: Callable[[], object]) -> bool:
        try:
            write()
        except Exception:
            logger.exception("could not write to the log at %s", self.location.path)
            return False
        return True
