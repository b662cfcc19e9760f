"""A lake that lasts from run to run.

A lake is a folder with data and a ledger. Every unit of work writes its data
to folders of its own and then adds one entry to the ledger, which names the
tables it replaced and those it appended to. Readers see only what the ledger
names, so all tables of an entry change in one step, and work that stopped
half-way leaves nothing but unused folders. Entries carry the name of their
work, by which a repeated attempt finds that it is already done.

Entries are written one after the other: a lake has one writing job at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalake.sources.tables import read_or_empty

LEDGER = "position long, work string, table string, folder string, replaces boolean"


class Lake:
    """The tables below ``root``, which all executors must reach.

    The ledger is read once; entries that other jobs add later show in a new ``Lake``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        schema = T.StructType.fromDDL(LEDGER)
        entries = spark.read.schema(schema).option("recursiveFileLookup", "true")
        ledger = read_or_empty(spark, f"{self.root}/ledger", schema, lambda path: entries.json(path))
        # one row per table that an entry changed, or a single one without a table
        self.ledger = [tuple(row) for row in ledger.orderBy("position").collect()]

    def done(self, work: str) -> bool:
        """Whether the named work is in the ledger."""
        return any(entry[1] == work for entry in self.ledger)

    def new_folder(self, work: str) -> str:
        """A folder for one attempt at some work; a later attempt gets another one."""
        return f"{self.root}/data/{work}-{uuid.uuid4().hex[:12]}"

    def record(self, work: str, replaced: dict[str, str] | None = None, appended: dict[str, str] | None = None) -> None:
        """Makes the written folders part of their tables, all at once."""
        changes = [(t, f, True) for t, f in (replaced or {}).items()]
        changes += [(t, f, False) for t, f in (appended or {}).items()]
        position = self.ledger[-1][0] + 1 if self.ledger else 1
        rows = [(position, work, *change) for change in changes or [(None, None, False)]]
        # one file, which appears under its name only when it is complete
        self.spark.createDataFrame(rows, LEDGER).coalesce(1).write.json(f"{self.root}/ledger/{position:012d}")
        self.ledger += rows

    def folders(self, table: str) -> list[str]:
        """Where the table's current rows lie: its last full version and what was appended since."""
        changes = [(folder, replaces) for _, _, name, folder, replaces in self.ledger if name == table]
        start = max((i for i, (_, replaces) in enumerate(changes) if replaces), default=0)
        return [folder for folder, _ in changes[start:]]

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table as the ledger has it now; empty if nothing was written, null in columns added later."""
        folders = self.folders(table)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


def open_lake(spark: SparkSession, root: str, tables: dict[str, str]) -> Lake:
    """The lake at ``root``; a new one starts with the given tables, which stay where they are."""
    lake = Lake(spark, root)
    if not lake.done("start"):
        lake.record("start", replaced=tables)
    return lake
