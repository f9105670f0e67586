"""Jobs that scan dashboard builds for PII, publish them, and load their marts back into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderledger import scratch
from orderledger.files import HadoopPath
from orderledger.operators import privacy
from orderledger.operators.groups import join_lookup
from orderledger.sinks import publish
from orderledger.sources import json_marts
from orderledger.sources.inbox import read_folder
from orderledger.store import Store


def _read_build_files(store: Store, build_dir: str | None) -> DataFrame:
    if build_dir:
        return read_folder(store.spark, build_dir, f"{publish.BUILD_PREFIX}dashboard")
    return store.table("shop_files")


def pii_pattern_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan builds pending release for text that matches PII patterns."""
    return privacy.scan_patterns(
        publish.get_build_files(Store(spark, data_dir, out_dir).table("shop_files"))
    )


def pii_value_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan builds pending release for the phone numbers, names and addresses of all stored customers."""
    store = Store(spark, data_dir, out_dir)
    return privacy.scan_values(
        publish.get_build_files(store.table("shop_files")), store.table("shop_orders")
    )


def gated_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    build_dir: str | None = None,
    public_dir: str | None = None,
) -> DataFrame:
    """Publish each dashboard build whose marts are all present, well formed and free of PII.

    Builds are read from ``build_dir`` if given, otherwise from ``shop_files``. ``public_dir`` defaults to
    ``public`` under ``out_dir``. All validation results are written before any file is copied, so a scan failure
    aborts the job without publishing anything.
    """
    with Store(spark, data_dir, out_dir) as store:
        files = _read_build_files(store, build_dir)
        validation_df = store.write(
            "publish_verdicts",
            publish.validate_builds(files, store.table("shop_orders")),
        )
        publish.publish_release(
            files,
            validation_df,
            HadoopPath(spark, public_dir or f"{store.out_dir}/public"),
        )
    return validation_df


def load_published_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    build_dir: str | None = None,
) -> DataFrame:
    """Load the JSON marts of dashboard builds into ``published_marts``, with one row per record and field.

    This allows builds to be compared. Compact and plain marts produce the same rows. Builds are read from
    ``build_dir`` if given, otherwise from ``shop_files``, whether or not they pass publish validation. Malformed
    files do not fail the job; they are listed with the reason in ``malformed_marts``.
    """
    with Store(spark, data_dir, out_dir) as store:
        marts = publish.get_mart_files(_read_build_files(store, build_dir))
        outline_df = scratch.materialize(json_marts.build_outline(marts))
        mart_names = marts.selectExpr(
            "file_id", "folder", "substring_index(file_name, '.', 1) AS mart"
        )
        structure_df = scratch.materialize(
            mart_names.join(json_marts.validate_structure(outline_df), "file_id")
        )
        fields = json_marts.read_fields(marts, outline_df, structure_df)
        published_df, _ = store.write_all(
            published_marts=join_lookup(fields, structure_df, ["file_id"]).select(
                "folder", "mart", *fields.columns[1:]
            ),
            malformed_marts=structure_df.where("reason IS NOT NULL").select(
                "file_id", "folder", "mart", "reason"
            ),
        )
    return published_df
