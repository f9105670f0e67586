"""Table storage: read-only inputs, overlaid by the partitioned Parquet tables that jobs have committed."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger import schemas, scratch
from orderledger.files import HadoopPath
from orderledger.partitions import (
    PARTITION,
    PERIOD_LENGTHS,
    read_partitions,
    write_partitions,
)
from orderledger.rules import RuleBook
from orderledger.settings import Settings


class Store:
    """Reads tables by name, and overwrites them in full or by partition.

    Every write goes to new folders under ``out_dir`` and is immediately visible to this instance. Other readers see
    it after ``commit``, which writes a small manifest mapping each partition to its folders. A job that stops before
    committing leaves every table unchanged, and no file is ever overwritten or deleted. Each ``out_dir`` supports
    only one writer at a time.

    As a context manager, a store commits when the block succeeds. A dry run writes only to scratch space. So does
    a store without an ``out_dir``, whose data lasts until the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        *,
        dry_run: bool = False,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.dry_run = dry_run
        self.started_at = datetime.now()
        self.run_name = f"{self.started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._given_dir = str(out_dir).rstrip("/") if out_dir else None
        commit_files = (
            HadoopPath(spark, f"{self._given_dir}/_commits").names() if out_dir else []
        )
        self._version = max(
            (
                int(name.removesuffix(".json"))
                for name in commit_files
                if name.endswith(".json")
            ),
            default=0,
        )
        self._committed = (
            self._commit_file(self._version).read_text() if self._version else "{}"
        )
        self.roll_back()

    def __enter__(self) -> Store:
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.commit()

    @property
    def out_dir(self) -> str:
        return (
            self._given_dir
            or f"{scratch.get_scratch_folder(self.spark)}/store-{self.run_name}"
        )

    @property
    def export_dir(self) -> str:
        """The run-specific folder for CSV and JSON exports. Folder names sort chronologically."""
        return f"{self._write_dir}/exports/{self.run_name}"

    @cached_property
    def rules(self) -> RuleBook:
        return RuleBook.from_table(self.table("shop_rules"))

    @cached_property
    def settings(self) -> Settings:
        settings_file = HadoopPath(self.spark, f"{self.data_dir}/settings.json")
        return (
            Settings.from_json(settings_file.read_text())
            if settings_file.exists()
            else Settings()
        )

    def with_settings(self, **overrides: object) -> Store:
        """Override the shop's settings with a job's options, ignoring any that are None."""
        self.settings = replace(
            self.settings,
            **{name: value for name, value in overrides.items() if value is not None},
        )
        return self

    @property
    def run_time(self) -> Column:
        return F.lit(self.started_at.isoformat(timespec="seconds")).cast(
            "timestamp_ntz"
        )

    @property
    def this_period(self) -> str:
        """The month or day of this run. A store's partition granularity is fixed on first use."""
        prefix_length = self.notes.setdefault(
            "period_length", PERIOD_LENGTHS[self.settings.partition_by]
        )
        return self.started_at.isoformat()[:prefix_length]

    def input_table(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.data_dir}/{name}.parquet")

    @property
    def written_tables(self) -> list[str]:
        return list(self._tables)

    def has_written(self, name: str) -> bool:
        return name in self._tables

    def has_input(self, name: str) -> bool:
        """Return whether the table includes input rows. A new shop may lack any input except ``shop_rules``."""
        input_path = self.input_table
        return self._keeps_input(name) and (
            input_path(name).exists() or not input_path("shop_rules").exists()
        )

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return a mapping from each written partition of a table to its folders."""
        return self._tables[name]["partitions"] if name in self._tables else {}

    def table(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        *,
        labelled: bool = False,
    ) -> DataFrame:
        """Read a table, excluding retired rows, or read only the given written ``partitions``.

        ``labelled`` keeps the partition column, unless the result includes the input table.
        """
        schema = schemas.TABLE_SCHEMAS.get(name) or self._tables[name]["schema"]
        if partitions is None and self.has_input(name):
            input_df = self.spark.read.schema(schema).parquet(
                self.input_table(name).path
            )
            return (
                input_df.unionByName(self.table(name, self.folders(name)))
                if self.folders(name)
                else input_df
            )
        df = read_partitions(self.spark, schema, self.folders(name), partitions)
        return df if labelled else df.drop(PARTITION)

    def write(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        repartition: bool = True,
    ) -> DataFrame:
        """Drop the whole table, or only the given written ``partitions``, then add ``df``. Return the rows written.

        ``repartition`` co-locates each partition's rows before writing, which costs a shuffle but avoids small files.
        """
        table_dir = HadoopPath(self.spark, f"{self._write_dir}/{name}")
        new_folders = write_partitions(
            name, df, table_dir, self.this_period, repartition
        )
        dropped = self.folders(name) if partitions is None else partitions
        retained = {
            partition: folders
            for partition, folders in self.folders(name).items()
            if partition not in dropped
        }
        self._tables[name] = {
            "keeps_input": partitions is not None and self._keeps_input(name),
            "schema": df.schema.toNullable().toDDL(),
            "partitions": retained
            | {
                partition: [*retained.get(partition, []), folder]
                for partition, folder in new_folders.items()
            },
        }
        return self.spark.read.schema(df.schema).parquet(*new_folders.values())

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently and return the rows written, in argument order."""
        return scratch.run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        return self.write(name, df, partitions=())

    def commit(self) -> None:
        """Atomically commit all pending writes and ``notes``. Fails if another job has committed in the meantime."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        if not self.dry_run:
            self._commit_file(self._version + 1).create_text(manifest)
        self._version, self._committed = self._version + 1, manifest

    def roll_back(self) -> None:
        """Discard pending writes and restore the last committed state."""
        manifest = json.loads(self._committed)
        self._tables, self.notes = manifest.get("tables", {}), manifest.get("notes", {})

    def _keeps_input(self, name: str) -> bool:
        return (
            self._tables[name]["keeps_input"]
            if name in self._tables
            else name in schemas.TABLE_SCHEMAS
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.out_dir}/_commits/{version:010d}.json")

    @property
    def _write_dir(self) -> str:
        return scratch.get_scratch_folder(self.spark) if self.dry_run else self.out_dir
