"""Validate dashboard builds and publish them to a public folder, blocking any that leak customer PII."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.files import HadoopPath
from orderledger.operators import privacy
from orderledger.operators.chunks import split_into_chunks
from orderledger.operators.groups import broadcast_if_small
from orderledger.sources import json_marts
from orderledger.sources.feed import union_all
from orderledger.tasks import map_rows, register_pickle_by_value, repartition_files

register_pickle_by_value(__name__)

# Allowlist of marts that may be published, each as <name>.json.
MARTS = (
    "summary",
    "daily",
    "daily_channel",
    "daily_team",
    "payments",
    "owners",
    "products",
    "items",
    "promotions",
    "sets",
    "monthly",
    "delivery",
    "reconciliation",
    "revenue_audit",
    "conversion",
)
BUILD_PREFIX = "publish/"
_COPY_CHUNK_BYTES = 2**20
_OWNERSHIP_MARKER = "_orderledger_public"
_RELEASE_PREFIX = "release-"


def get_build_files(files_df: DataFrame) -> DataFrame:
    """Return all files that belong to builds pending release."""
    return files_df.where(F.col("folder").startswith(BUILD_PREFIX))


def get_mart_files(files_df: DataFrame) -> DataFrame:
    """Return each build's allowlisted mart files, deduplicated to the latest file per name."""
    marts_df = get_build_files(files_df).where(
        F.col("file_name").isin(*[f"{name}.json" for name in MARTS])
    )
    latest_df = marts_df.groupBy("folder", "file_name").agg(
        F.max("file_id").alias("file_id")
    )
    return marts_df.join(
        broadcast_if_small(scratch.materialize(latest_df.select("file_id"))),
        "file_id",
        "left_semi",
    )


def validate_builds(files_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return each build's ``verdict`` and its counts of marts that are missing, malformed or contain PII.

    All three checks process files in chunks, so a mart can be any size without delaying other builds.
    """
    marts_df = get_mart_files(files_df)
    malformed_df, pattern_hits_df, value_hits_df = scratch.run_concurrently(
        files_df.sparkSession,
        lambda: json_marts.validate_structure(json_marts.build_outline(marts_df)).where(
            "reason IS NOT NULL"
        ),
        partial(privacy.scan_patterns, marts_df),
        lambda: privacy.scan_values(marts_df, orders_df).where("kind != 'staff_name'"),
    )
    findings_df = union_all(
        [
            malformed_df.selectExpr("file_id", "'malformed' AS flaw"),
            pattern_hits_df.selectExpr("file_id", "'pattern_files' AS flaw"),
            value_hits_df.selectExpr("file_id", "'value_files' AS flaw"),
            marts_df.selectExpr("file_id", "'present' AS flaw"),
        ]
    )
    counts_df = (
        get_build_files(files_df)
        .join(findings_df.distinct(), "file_id", "left")
        .groupBy("folder")
        .agg(
            F.expr(
                f"CAST({len(MARTS)} - count_if(flaw = 'present') AS INT) AS missing"
            ),
            *[
                F.expr(f"CAST(count_if(flaw = '{finding}') AS INT) AS {finding}")
                for finding in ("malformed", "pattern_files", "value_files")
            ],
        )
    )
    verdict_sql = """CASE WHEN missing > 0 THEN 'missing' WHEN malformed > 0 THEN 'malformed'
                      WHEN pattern_files > 0 THEN 'pattern_hit' WHEN value_files > 0 THEN 'value_hit'
                      ELSE 'published' END AS verdict"""
    return counts_df.selectExpr(
        "folder", verdict_sql, "missing", "malformed", "pattern_files", "value_files"
    )


def _sanitize_build_name(folder: str) -> str:
    """URL-encode a build's folder name into a single safe path segment."""
    return "build-" + quote(folder.removeprefix(BUILD_PREFIX), safe="")


def _copy_files(staging_uri: str, chunks: Iterator[tuple]) -> Iterator[tuple]:
    """Write files to the staging folder chunk by chunk. Idempotent: a retry writes the same bytes to each path."""
    filesystem, root = fs.FileSystem.from_uri(staging_uri.replace("s3a://", "s3://", 1))
    for (folder, file_name), file_chunks in groupby(chunks, key=itemgetter(0, 1)):
        filesystem.create_dir(f"{root}/{_sanitize_build_name(folder)}")
        with filesystem.open_output_stream(
            f"{root}/{_sanitize_build_name(folder)}/{file_name}"
        ) as stream:
            bytes_written = sum(stream.write(chunk) for *_, chunk in file_chunks)
        yield (bytes_written,)


def _list_releases(public_dir: HadoopPath) -> list[str]:
    return [name for name in public_dir.names() if name.startswith(_RELEASE_PREFIX)]


def claim_folder(public_dir: HadoopPath) -> None:
    """Write the ownership marker to a new or empty folder. Raise if a non-empty folder has no marker."""
    entries = public_dir.names()
    if not entries:
        (public_dir / _OWNERSHIP_MARKER).create_text(
            "Releases of the sales dashboard. A build's newest release is live.\n"
        )
    elif _OWNERSHIP_MARKER not in entries:
        raise PermissionError(
            f"{public_dir.path} was not created by this job; choose a new or empty folder"
        )


def publish_release(
    files_df: DataFrame, verdicts_df: DataFrame, public_dir: HadoopPath
) -> None:
    """Copy the marts of builds that passed validation to ``release-<n>/build-<name>/``.

    Executors write to a hidden staging folder that is renamed once all tasks finish, so a build is published
    atomically. Earlier releases are never modified, so a blocked build's previous release stays live.
    """
    claim_folder(public_dir)
    approved_df = get_mart_files(files_df).join(
        verdicts_df.where("verdict = 'published'"), "folder", "left_semi"
    )
    staging_dir = public_dir / f".staging-{uuid.uuid4().hex}"
    chunks_df = repartition_files(approved_df).select(
        "folder",
        "file_name",
        F.explode(split_into_chunks("content", ".", _COPY_CHUNK_BYTES)),
    )
    if map_rows(
        chunks_df, partial(_copy_files, staging_dir.uri), "bytes BIGINT"
    ).count():
        last_release_no = max(
            (
                int(name.removeprefix(_RELEASE_PREFIX))
                for name in _list_releases(public_dir)
            ),
            default=0,
        )
        staging_dir.rename_to(
            public_dir / f"{_RELEASE_PREFIX}{last_release_no + 1:06d}"
        )


def get_latest_release(public_dir: HadoopPath, folder: str) -> HadoopPath | None:
    """Return the path of a build's latest release, or None if it was never published."""
    candidates = (
        public_dir / name / _sanitize_build_name(folder)
        for name in reversed(_list_releases(public_dir))
    )
    return next((candidate for candidate in candidates if candidate.exists()), None)
