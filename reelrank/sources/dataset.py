"""Access to the tables in a job's input directory."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import run_concurrently
from reelrank.sources import files
from reelrank.sources.csv_tables import read_csv_table
from reelrank.sources.deliveries import CsvFileDelivery, LineTableDelivery
from reelrank.sources.intake import FileSet, FileSource
from reelrank.sources.loaded import LoadedTable
from reelrank.sources.schemas import CORE_TABLES, SCHEMAS
from reelrank.sources.tables import read_parquet_dirs


class Dataset:
    """A directory of tables, each stored as a file or directory named ``NAME.parquet``.

    Ratings, movies, tags and links fall back to the output of a load job in this directory, and then to CSV:
    files such as ``ratings.csv`` or ``ratings-0001.csv.gz``, or a ``ratings`` directory containing them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        if table not in CORE_TABLES or self.has_parquet(table):
            return self.spark.read.schema(SCHEMAS[table]).parquet(
                self.parquet_path(table)
            )
        if (loaded_table := LoadedTable(self.spark, self.path, table)).last_load_no():
            return loaded_table.as_input()
        return read_csv_table(self.spark, table, self._csv_paths(table))

    def stamp(self, *tables: str) -> list[str]:
        """Return fingerprints that change whenever the files of the given tables change."""
        return [
            files.stamp(self.spark, path)
            for table in tables
            for path in self._paths(table)
        ]

    def write(self, **tables: DataFrame) -> None:
        """Write new Parquet tables to the dataset. The tables must not already exist."""
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(self.parquet_path(name)),
            tables,
        )

    def source(self, table: str) -> FileSource:
        """Return a table as a `FileSource` for incremental, exactly-once ingestion."""
        if table not in CORE_TABLES or self.has_parquet(table):
            paths = [self.parquet_path(table)]
            read_fn = partial(read_parquet_dirs, self.spark, SCHEMAS[table])
        elif (loaded_table := LoadedTable(self.spark, self.path, table)).last_load_no():
            return loaded_table.as_source()
        else:
            paths = self._csv_paths(table)
            read_fn = partial(read_csv_table, self.spark, table)
        return FileSet(self.spark, self.path, paths, read_fn)

    def delivery(self, table: str) -> FileSource:
        """Return a table's unvalidated CSV input: the landing table ``NAME_csv.parquet`` if present, else CSV files."""
        if self.has_parquet(f"{table}_csv"):
            return LineTableDelivery(self[f"{table}_csv"])
        return CsvFileDelivery(self.spark, self.path, self._csv_paths(table))

    def register_views(self, *tables: str) -> None:
        """Register each table as a temporary view with the same name."""
        for table in tables:
            self[table].createOrReplaceTempView(table)

    def has_parquet(self, table: str) -> bool:
        return files.exists(self.spark, self.parquet_path(table))

    def parquet_path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def _paths(self, table: str) -> list[str]:
        if table not in CORE_TABLES or self.has_parquet(table):
            return [self.parquet_path(table)]
        last_load = LoadedTable(self.spark, self.path, table).folder.latest()
        return [last_load.path] if last_load else self._csv_paths(table)

    def _csv_paths(self, table: str) -> list[str]:
        matches_table = re.compile(rf"{table}(([-_].*)?\.csv(\.gz|\.bz2)?)?").fullmatch
        paths = [
            f"{self.path}/{name}"
            for name in files.names(self.spark, self.path)
            if matches_table(name)
        ]
        if not paths:
            raise FileNotFoundError(
                f"{self.path} holds neither Parquet nor CSV files of {table}"
            )
        return sorted(paths)
