"""Keyed replace into a relational table through a run-unique staging table.

The executors write the batch to the staging table in parallel
(``DataFrame.write.jdbc``); then the driver, over one connection and in one
transaction, deletes the target rows whose key is staged, inserts the staged
rows and drops the staging table. Any failure rolls the transaction back, so
the target is unchanged, and the staging table this run created is dropped.

The connection is anything with ``execute(sql)``, ``commit()``,
``rollback()`` and ``close()``; ``jvm_connection`` adapts a JDBC connection
opened through the Spark driver's JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from .store import to_stored_columns


class Connection(Protocol):
    def execute(self, sql: str) -> None: ...

    def commit(self) -> None: ...

    def rollback(self) -> None: ...

    def close(self) -> None: ...


class _JvmConnection:
    def __init__(self, jconn):
        self._conn = jconn
        self._conn.setAutoCommit(False)

    def execute(self, sql: str) -> None:
        stmt = self._conn.createStatement()
        try:
            stmt.executeUpdate(sql)
        finally:
            stmt.close()

    def commit(self) -> None:
        self._conn.commit()

    def rollback(self) -> None:
        self._conn.rollback()

    def close(self) -> None:
        self._conn.close()


def jvm_connection(spark, url: str, properties: dict[str, str]) -> Connection:
    """A transactional JDBC connection opened by the Spark driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return _JvmConnection(jvm.java.sql.DriverManager.getConnection(url, props))


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def replace_statements(target: str, stage: str, columns: list[str], key: str) -> list[str]:
    cols = ", ".join(_quote(c) for c in columns)
    return [
        f"DELETE FROM {target} WHERE {_quote(key)} IN (SELECT {_quote(key)} FROM {stage})",
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {stage}",
        f"DROP TABLE {stage}",
    ]


def _drop_stage(conn: Connection, stage: str) -> None:
    """Remove the staging table after a failure; it may not exist yet."""
    try:
        conn.execute(f"DROP TABLE {stage}")
        conn.commit()
    except Exception:
        conn.rollback()


def jdbc_replace(batch: DataFrame, target: str, connect: Callable[[], Connection],
                 stage_writer: Callable[[DataFrame, str], None], key: str = "profile_id",
                 stage_prefix: str = "segment_stage") -> str:
    """Stage ``batch`` (stored column names) and swap it into ``target`` in one transaction.

    ``stage_writer(df, table)`` writes the staging table, for example
    ``lambda df, t: df.write.jdbc(url, t, mode="errorifexists", properties=props)``.
    Returns the staging table name.
    """
    rows = to_stored_columns(batch)
    stage = f"{stage_prefix}_{uuid.uuid4().hex[:16]}"
    try:
        stage_writer(rows, stage)
    except Exception:
        conn = connect()
        _drop_stage(conn, stage)
        conn.close()
        raise
    conn = connect()
    try:
        for sql in replace_statements(target, stage, rows.columns, key):
            conn.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        _drop_stage(conn, stage)
        raise
    finally:
        conn.close()
    return stage
