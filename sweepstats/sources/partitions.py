"""Tables that jobs update by replacing whole partitions, several tables at a time.

A job's folder holds ``<table>/version=<id>/<partition>/`` folders, which are never
changed once written, and ``commits/number=<n>/``, one small file per commit that
names the current folder of every partition. A step writes new versions of the
partitions that it changes and then its commit, so readers see all of its changes
or none, and a step that was stopped halfway is simply done again.

Superseded versions are left in place for readers that still use them; ``unused``
lists them for whoever cleans up. A folder has one writer at a time, as a
streaming checkpoint has.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "number long, batch_id long, name string, part array<string>, path string, schema string"
Part = tuple[str, ...]


class Snapshot:
    """The tables of ``folder`` as of its last commit, and changes not yet committed.

    Holds one entry per partition on the driver, as Spark does for any
    partitioned table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.number, self.batch_id = 0, -1
        self.parts: dict[str, dict[Part, str]] = {}
        self.schemas: dict[str, StructType] = {}
        try:
            commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        last = commits.agg(F.max("number")).scalar()
        for row in commits.where(F.col("number") == last).collect():
            self.number, self.batch_id = row["number"], row["batch_id"]
            if row["schema"]:
                self.schemas[row["name"]] = StructType.fromJson(json.loads(row["schema"]))
                self.parts.setdefault(row["name"], {})
            elif row["path"]:
                self.parts.setdefault(row["name"], {})[tuple(row["part"])] = row["path"]

    @staticmethod
    def parts_of(rows: DataFrame, by: Iterable[str]) -> set[Part]:
        """The partitions that ``rows`` belong to."""
        return {tuple(map(str, row)) for row in rows.select(*by).distinct().collect()}

    def read(self, name: str, among: set[Part] | None = None) -> DataFrame | None:
        """The table, or those of its partitions that are in ``among``; None before its first commit."""
        if name not in self.schemas:
            return None
        schema = self.schemas[name]
        paths = [path for part, path in self.parts[name].items() if among is None or part in among]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(*paths)
                .select(*schema.names))

    def replace(self, name: str, rows: DataFrame, by: list[str], among: set[Part] | None = None) -> None:
        """Replace the partitions in ``among`` (by default those of ``rows``) by ``rows``.

        Partitions without rows are gone afterwards.
        """
        root = f"{self.folder}/{name}"
        path = f"{root}/version={uuid.uuid4().hex}"
        rows.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
        self.schemas[name] = StructType([rows.schema[c] for c in rows.columns])
        files = (self.spark.read.schema(rows.schema).option("basePath", root).parquet(path)
                 .select(*by, F.input_file_name().alias("file")).distinct().collect())
        written = {tuple(map(str, row[:-1])): unquote(row["file"]).rpartition("/")[0] for row in files}
        kept = {part: at for part, at in self.parts.get(name, {}).items() if part not in (among or ())}
        self.parts[name] = kept | written

    def merge(self, name: str, rows: DataFrame, by: list[str], resolve: Callable[[DataFrame], DataFrame]) -> set[Part]:
        """Add ``rows``; ``resolve`` is given old and new rows of each partition concerned. Returns these partitions."""
        among = self.parts_of(rows, by)
        before = self.read(name, among)
        self.replace(name, resolve(rows if before is None else before.unionByName(rows)), by, among)
        return among

    def commit(self, batch_id: int | None = None) -> None:
        """Make all changes current. The single file appears whole or not at all."""
        self.number, self.batch_id = self.number + 1, self.batch_id if batch_id is None else batch_id
        entries = [(self.batch_id, name, None, None, schema.json()) for name, schema in self.schemas.items()]
        entries += [(self.batch_id, name, list(part), path, None)
                    for name, parts in self.parts.items() for part, path in parts.items()]
        fields = COMMITS.removeprefix("number long, ")
        self.spark.createDataFrame(entries or [(self.batch_id, None, None, None, None)], fields).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/commits/number={self.number}")

    def unused(self, name: str) -> list[str]:
        """Folders of partitions of ``name`` that the current commit no longer names."""
        files = self.spark.read.schema(self.schemas[name]).parquet(f"{self.folder}/{name}").select(
            F.input_file_name().alias("file")).distinct().collect()
        return sorted({unquote(row["file"]).rpartition("/")[0] for row in files} - set(self.parts[name].values()))
