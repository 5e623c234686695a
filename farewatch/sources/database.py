"""JDBC access to the price table. The SQL is compatible with PostgreSQL and Derby."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators.validation import COLUMN_RULES, ColumnRule
from farewatch.schemas import TIMESTAMP_NTZ, DATE, INT, PRICE_VALUE_COLUMNS, PRICES

DEFAULT_TABLE = "flight_prices"

_SQL_TYPES = {DATE: "DATE", INT: "INT", TIMESTAMP_NTZ: "TIMESTAMP"}
_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC client for the price table. ``connections`` caps read and write parallelism."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str = DEFAULT_TABLE
    connections: int = 8

    def __post_init__(self) -> None:
        if not _TABLE_NAME.fullmatch(self.table):
            raise ValueError(f"Not a plain table name: {self.table!r}")

    def ensure_table(self, spark: SparkSession) -> None:
        """Create the price table if missing, with an identity key and NOT NULL constraints."""
        try:
            self._execute(spark, f"SELECT id FROM {self.table} WHERE 1 = 0")
        except Py4JJavaError:
            key = "id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"
            self._execute(
                spark,
                f"CREATE TABLE {self.table} ({key}, {self._column_definitions()})",
            )

    def fetch_dates(self, spark: SparkSession) -> set[str]:
        """Return the distinct fetch dates, creating the table if it is missing."""
        self.ensure_table(spark)
        with self._statement(spark) as statement:
            result = statement.executeQuery(
                f"SELECT DISTINCT fetch_date FROM {self.table}"
            )
            return {result.getString(1) for _ in iter(result.next, False)}

    def insert(self, offers: DataFrame, replacing: Collection[str] = ()) -> None:
        """Insert typed offers, replacing existing rows for the fetch dates in ``replacing``.

        Each offer must have a unique ``row_id``. Executors commit independently, so they write to
        a staging table, which a single transaction then copies to the target table. That step
        also deduplicates rows written twice by retried tasks.
        """
        self._move_in(offers, _date_predicate(replacing) if replacing else None)

    def exchange(self, to_delete: DataFrame, offers: DataFrame) -> None:
        """Atomically delete the rows whose ``id`` is in ``to_delete`` and insert ``offers``."""
        with self._staged(to_delete.select("id"), "id BIGINT") as ids_table:
            self._move_in(offers, f"id IN (SELECT id FROM {ids_table})")

    def read(
        self, spark: SparkSession, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table in parallel by ID range, optionally filtered to the given fetch dates."""
        predicate = "1 = 1" if dates is None else _date_predicate(dates)
        subquery = f"(SELECT * FROM {self.table} WHERE {predicate}) wanted"
        with self._statement(spark) as statement:
            result = statement.executeQuery(f"SELECT MIN(id), MAX(id) FROM {subquery}")
            result.next()
            min_id = result.getLong(1)
            max_id = result.getLong(2)
        df = spark.read.option("preferTimestampNTZ", True).jdbc(
            self.url,
            subquery,
            column="id",
            lowerBound=min_id,
            upperBound=max(max_id, min_id + self.connections),
            numPartitions=self.connections,
            properties={"fetchsize": str(_BATCH_ROWS), **self.properties},
        )
        renamed_df = df.toDF(*[name.lower() for name in df.columns])
        return renamed_df.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICES]
        )

    def _move_in(self, offers: DataFrame, delete_predicate: str | None) -> None:
        """Atomically delete rows matching ``delete_predicate``, if given, and insert ``offers``."""
        spark = offers.sparkSession
        self.ensure_table(spark)
        # Spark cannot write nulls to Derby VARCHAR columns. Valid offers never contain empty
        # strings, so the empty string serves as a null sentinel in the staging table.
        df = offers.select("row_id", *PRICE_VALUE_COLUMNS).fillna("")
        with self._staged(
            df, f"row_id BIGINT, {self._column_definitions()}"
        ) as staging_table:
            columns = ", ".join(PRICE_VALUE_COLUMNS)
            values = ", ".join(_empty_to_null_sql(rule) for rule in COLUMN_RULES)
            self._execute(
                spark,
                *(
                    [f"DELETE FROM {self.table} WHERE {delete_predicate}"]
                    if delete_predicate
                    else []
                ),
                f"INSERT INTO {self.table} ({columns}) SELECT {values}"
                f" FROM (SELECT DISTINCT row_id, {columns} FROM {staging_table}) staged",
            )

    @contextmanager
    def _staged(self, df: DataFrame, columns_ddl: str) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit."""
        spark = df.sparkSession
        staging_table = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        self._execute(spark, f"CREATE TABLE {staging_table} ({columns_ddl})")
        try:
            writer = df.write.options(
                numPartitions=self.connections, batchsize=_BATCH_ROWS
            )
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            yield staging_table
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _column_definitions(self) -> str:
        # Length limits are in characters, but Derby counts UTF-16 code units (up to two each).
        units_per_char = 2 if self.url.startswith("jdbc:derby:") else 1
        definitions = []
        for rule in COLUMN_RULES:
            if rule.parse:
                sql_type = _SQL_TYPES[PRICES[rule.target].dataType]
            else:
                sql_type = f"VARCHAR({rule.max_length * units_per_char})"
            definitions.append(
                f"{rule.target} {sql_type}{' NOT NULL' if rule.required else ''}"
            )
        return ", ".join(definitions)

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._statement(spark) as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in its own transaction; commit on success, roll back on error."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _date_predicate(dates: Collection[str]) -> str:
    literals = ", ".join(
        f"CAST('{date.fromisoformat(day)}' AS DATE)" for day in sorted(dates)
    )
    return f"fetch_date IN ({literals})" if dates else "1 = 0"


def _empty_to_null_sql(rule: ColumnRule) -> str:
    if rule.required or rule.parse:
        return rule.target
    return f"CASE WHEN LENGTH({rule.target}) > 0 THEN {rule.target} END"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database for the duration of the ``with`` block.

    It is visible only to this process, so it works only in ``local`` mode.
    """
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise ValueError(
            "Executors cannot reach an embedded database; pass a Database instead."
        )
    java = spark._jvm.java
    # Prevent Derby from writing its log file to the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:fares_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby signals a successful drop with a connection error (SQLSTATE 08006).
            if error.java_exception.getSQLState() != "08006":
                raise
