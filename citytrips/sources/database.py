"""Relational database access over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from citytrips.runtime import is_local

SETTING_PREFIX = "spark.citytrips.jdbc."

# ``numPartitions`` limits concurrent connections. ``stringtype`` lets PostgreSQL coerce string
# parameters to the target column's type.
DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "stringtype": "unspecified",
}

# Derby ships with Spark and runs embedded in the driver JVM, so it only works in local mode.
EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.language.sequence.preallocator": "100000",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "5000",
}


def _embedded_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    for name, value in EMBEDDED_PROPERTIES.items():
        properties.putIfAbsent(name, value)
    return f"jdbc:derby:memory:citytrips-{uuid.uuid4().hex}"


class Database:
    """A JDBC client for ``url``. ``options`` are Spark's JDBC options, including credentials.

    Executors read and write rows directly. Individual statements run from the Spark driver,
    which therefore also needs the JDBC jar on its classpath.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark, self.url = spark, url
        self.options = DEFAULT_OPTIONS | dict(options or {})

    def read(self, table: str, **options) -> DataFrame:
        """Read a table or a parenthesized subquery with an alias."""
        reader = self.spark.read.format("jdbc").options(**self.options | options)
        return reader.load(url=self.url, dbtable=table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert rows by column name. Omitted columns get their database defaults."""
        writer = rows.write.format("jdbc").options(**self.options)
        writer.save(mode="append", url=self.url, dbtable=table)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                return tables.next()

    def drop(self, table: str) -> None:
        """Drop a table if it exists. Not every database supports ``DROP TABLE IF EXISTS``."""
        if self.has_table(table):
            self.execute(f"DROP TABLE {table}")

    def execute(self, sql: str) -> None:
        """Execute a statement that returns no rows."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return result.getLong(1)

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update({name: str(value) for name, value in self.options.items()})
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the session's ``spark.citytrips.jdbc.url``.

    Other settings with that prefix, such as ``user`` and ``password``, become JDBC options. A local
    session without a URL gets a new in-memory database, which is dropped when the context exits.
    """
    conf_keys = [key for key in spark.conf.getAll if key.startswith(SETTING_PREFIX)]
    options = {
        key.removeprefix(SETTING_PREFIX): spark.conf.get(key) for key in conf_keys
    }
    if url := options.pop("url", None):
        yield Database(spark, url, options)
        return
    url = _embedded_url(spark)
    try:
        yield Database(spark, f"{url};create=true", options)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
