"""SparkSession helpers for tests."""

from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from orderledger.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a zone far from UTC with a midnight DST transition to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        # The remaining settings speed up running many short queries on small data.
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def changed_settings(spark: SparkSession, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
