"""Helpers for reading exported files without Spark, as downstream consumers do."""

import csv
import json
from decimal import Decimal
from pathlib import Path


def get_latest_export_dir(out_dir) -> Path:
    return max(Path(out_dir, "exports").iterdir())


def read_csv(out_dir, name: str) -> list[dict]:
    (csv_dir,) = get_latest_export_dir(out_dir).glob(f"private/{name}_????-??-??")
    rows = []
    for part_path in sorted(csv_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_document(directory, name: str):
    return json.loads(
        Path(directory, f"{name}.json").read_text("utf-8"), parse_float=Decimal
    )


def read_mart(directory, name: str) -> list[dict]:
    return decode_mart_records(read_document(directory, name))


def decode_mart_records(document) -> list[dict]:
    """Return a mart's records from either the plain list format or the dictionary-encoded format."""
    if isinstance(document, list):
        return document

    def decode(column, value):
        return (
            document["dict"][column][value]
            if column in document["dict"] and value is not None
            else value
        )

    return [
        {column: decode(column, value) for column, value in zip(document["cols"], row)}
        for row in document["rows"]
    ]
