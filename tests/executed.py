"""Helpers for inspecting query plans, including those of intermediate DataFrames that a job writes or checkpoints."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def stored_frames():
    """Yield a list that captures every DataFrame written or checkpointed by any thread inside the block."""
    frames = []
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint

    def with_capture(method):
        return lambda frame: frames.append(frame) or method(frame)

    with patch.multiple(
        DataFrame,
        write=property(with_capture(write)),
        checkpoint=with_capture(checkpoint),
    ):
        yield frames


def physical_plan(frame) -> str:
    return frame._jdf.queryExecution().sparkPlan().toString()


def get_shuffle_stats(*frames) -> list[tuple[list[str], int]]:
    """Return (column names, records written) for each shuffle in the DataFrames' executed plans.

    Record counts are only populated once the DataFrame has been collected.
    """

    def iter_shuffles(node):
        name = node.nodeName()
        if name == "Exchange":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if name == "AdaptiveSparkPlan":
            yield from iter_shuffles(node.executedPlan())
        if name.endswith("QueryStage"):
            yield from iter_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    return [
        shuffle
        for frame in frames
        for shuffle in iter_shuffles(frame._jdf.queryExecution().executedPlan())
    ]
