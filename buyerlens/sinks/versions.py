"""Versioned folders: complete versions that become current only once committed.

Layout under a root folder::

    root/version=000001-<id>/  one complete version (Parquet, CSV, ...)
    root/_log/<sequence>.json   commit log, one line per committed version

A writer first writes a new version folder and then claims the next sequence
number, by putting the log entry in place under a name that only one writer can
take (see ``claims``). So of writers that started from the same version exactly
one succeeds, however close they are. Readers take the version with the highest
sequence in the log; a version folder that never reached the log (a stopped or
beaten run) is ignored. The folder being read is never overwritten, and nothing
is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from .claims import put_once

# One row per committed version; ``mark`` is an optional number the writer records with it.
LOG_SCHEMA = "seq bigint, path string, committed_at timestamp, mark bigint"


class VersionConflict(RuntimeError):
    """Another writer committed a version since this one read the folder; read again and redo the write."""


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest(self) -> tuple[int, str, int | None] | None:
        """(sequence, path, mark) of the latest committed version, or None."""
        log = self.log()
        row = None if log is None else log.orderBy(F.col("seq").desc()).select("seq", "path", "mark").first()
        return None if row is None else tuple(row)

    def current(self) -> tuple[int, str] | None:
        """(sequence, path) of the latest committed version, or None."""
        latest = self.latest()
        return None if latest is None else latest[:2]

    def history(self) -> list[tuple[int, str]]:
        """(sequence, path) of every committed version, oldest first (the log is one row per commit)."""
        return [(seq, path) for seq, path, _ in self.entries()]

    def entries(self, after: int = 0) -> list[tuple[int, str, int | None]]:
        """(sequence, path, mark) of the committed versions with a sequence above ``after``, oldest first."""
        log = self.log()
        if log is None:
            return []
        rows = log.where(F.col("seq") > after).select("seq", "path", "mark").orderBy("seq").collect()
        return [(r["seq"], r["path"], r["mark"]) for r in rows]

    def commit(self, write: Callable[[str], object], mark: int | None = None, after: int | None = None) -> str:
        """Write a new version with ``write(path)`` and then record it (with ``mark``) as current.

        ``after`` is the sequence of the version that the new one was made from
        (0 for none). Raises ``VersionConflict`` if it is no longer the latest.
        """
        if after is None:
            latest = self.latest()
            after = 0 if latest is None else latest[0]
        seq = after + 1
        path = f"{self.root}/version={seq:06d}-{uuid.uuid4().hex[:12]}"
        write(path)
        entry = {"seq": seq, "path": path, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "mark": mark}
        if not put_once(self.spark, f"{path}/_entry.json", f"{self.log_path}/{seq:09d}.json", json.dumps(entry) + "\n"):
            raise VersionConflict(f"version {seq} of {self.root} was committed by another writer")
        return path
