"""Stored results under fixed names, replaced as a whole.

A store is a folder with a log.  Every publication writes its tables to a new folder and then
adds their names to the log in one file, so readers see all of a publication or nothing of
it: a run that stopped half-way leaves no trace in what is read, and running it again gives
what one uninterrupted run gives.  Nothing is deleted; earlier publications stay readable
until their folders are cleared away by hand.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartet.session import output_folder

LOG_SCHEMA = "number long, name string, part string, path string, format string, schema string"
#: CSV that comes back unchanged: null is an empty field and empty text a quoted one, quotes
#: are doubled, and line breaks, backslashes and spaces stay as they are.  Files are kept
#: small, since one with line breaks in its fields is read by one task.
EXACT_CSV = {"header": True, "escape": '"', "lineSep": "\n", "multiLine": True, "emptyValue": '""',
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "maxRecordsPerFile": 1_000_000}
#: For reading: empty fields get this mark, which no text holds, so that quoted empty text is
#: not taken for null.
READ_CSV = EXACT_CSV | {"emptyValue": "", "nullValue": "\uffff\uffff"}
WRITE_OPTIONS = {"parquet": {}, "csv": EXACT_CSV, "json": {"ignoreNullFields": False}}


@dataclass
class Store:
    """The published tables below ``folder``."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        """All publications: a row per table, or per part of a table."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def publish(self, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                formats: dict[str, str] | None = None, parts: dict[str, str] | None = None,
                replaced: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write ``tables`` in order, make them current together and return what was written.

        A table may be a function of the tables written before it, by name.
        ``formats`` names tables that are written as ``csv`` or ``json`` instead of Parquet.
        ``parts`` names a text column by whose few values a table is stored in parts.
        ``replaced`` lists, for such a table, the only parts that are replaced; its other
        parts stay as they are.
        """
        formats, parts, replaced = formats or {}, parts or {}, replaced or {}
        run = f"{self.folder}/{uuid.uuid4().hex}"
        entries, done = [], {}
        for name, df in tables.items():
            df = df if isinstance(df, DataFrame) else df(done)
            kind, path, part = formats.get(name, "parquet"), f"{run}/{name}", parts.get(name)
            writer = df.write.format(kind).options(**WRITE_OPTIONS[kind])
            (writer.partitionBy(part) if part else writer).save(path)
            schema = StructType([f for f in df.schema.fields if f.name != part]).json()
            if kind == "parquet":
                done[name] = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            if not part:
                entries.append((name, None, path, kind, schema))
                continue
            written = {row[0] for row in done[name].select(part).distinct().collect()}
            if name not in replaced:
                entries.append((name, None, None, kind, schema))
            entries += [(name, value, f"{path}/{part}={value}" if value in written else None, kind, schema)
                        for value in sorted(written.union(replaced.get(name, [])))]
        self._record(entries)
        return done

    def _record(self, entries: list[tuple]) -> None:
        last = self.log().agg(F.max("number")).first()[0] or 0
        self.spark.createDataFrame([(last + 1, *entry) for entry in entries], LOG_SCHEMA).coalesce(
            1).write.mode("append").parquet(f"{self.folder}/log")

    def publish_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted model under a fixed name, where later sessions find it."""
        path = f"{self.folder}/{uuid.uuid4().hex}/{name}"
        model.write().save(path)
        self._record([(name, None, path, "model", None)])

    def model(self, name: str) -> PipelineModel:
        """The model last saved under ``name``."""
        return PipelineModel.load(self.paths(name)[0])

    def paths(self, name: str) -> list[str]:
        """The folders that hold the current rows of a table."""
        return [entry.path for entry in self._current(name) if entry.path]

    def table(self, name: str, keep: Callable[[str], bool] = lambda part: True) -> DataFrame:
        """The current rows of a table stored as Parquet, or of the parts that ``keep`` wants."""
        current = self._current(name)
        if not current:
            raise LookupError(f"{name} was never published in {self.folder}")
        schema = StructType.fromJson(json.loads(current[-1].schema))
        paths = [entry.path for entry in current if entry.path and keep(entry.part)]
        return (self.spark.read.schema(schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], schema))

    def exported(self, name: str) -> DataFrame:
        """A table published as CSV, read back with the types it was written with."""
        current = self._current(name)
        return self.spark.read.schema(StructType.fromJson(json.loads(current[-1].schema))).options(
            **READ_CSV).csv([entry.path for entry in current])

    def __contains__(self, name: str) -> bool:
        return bool(self._current(name))

    def _current(self, name: str) -> list:
        entries = self.log().where(F.col("name") == name).orderBy("number", "path").collect()
        whole = max((entry.number for entry in entries if entry.part is None), default=0)
        latest = {entry.part: entry for entry in entries if entry.number >= whole}
        return list(latest.values())


def job_store(spark: SparkSession, job: str, base: str) -> Store:
    """The store of ``job`` for the input tables in folder ``base``."""
    return Store(spark, output_folder(spark, job, hashlib.sha256(base.encode()).hexdigest()[:12]))
