"""File listings for detecting the files added to an input table since a previous run."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame

from orderledger import schemas
from orderledger.files import DataFile
from orderledger.store import Store

_GLOB_CHARACTERS = re.compile(r"[\\\[\]{}*?]")


@dataclass(frozen=True)
class FileListing:
    """A snapshot of an input table's files, oldest first. Files that arrive later are not included."""

    store: Store
    name: str
    files: tuple[DataFile, ...]

    @classmethod
    def of(cls, store: Store, table_name: str) -> FileListing:
        return cls(
            store, table_name, tuple(sorted(store.input_table(table_name).data_files()))
        )

    @cached_property
    def mark(self) -> str:
        """A compact fingerprint of this listing: the file count and a hash of the file metadata."""
        return f"{len(self.files)}-{sha256(repr(self.files).encode()).hexdigest()[:16]}"

    def since(self, previous_mark: str) -> FileListing | None:
        """Return the files added since the listing identified by ``previous_mark``.

        Return None if they can't be determined because a previously listed file was modified or deleted, or a new
        file predates one of them.
        """
        previous_count = int(previous_mark.partition("-")[0])
        previous_listing = replace(self, files=self.files[:previous_count])
        return (
            replace(self, files=self.files[previous_count:])
            if previous_listing.mark == previous_mark
            else None
        )

    def rows(self) -> DataFrame:
        table_path = self.store.input_table(self.name)
        reader = self.store.spark.read.schema(schemas.TABLE_SCHEMAS[self.name])
        if self.files and table_path.is_folder():
            reader = reader.option("basePath", table_path.absolute)
        return reader.parquet(
            *(_GLOB_CHARACTERS.sub(r"\\\g<0>", file.path) for file in self.files)
        )
