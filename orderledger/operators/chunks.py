"""Split whole files into chunks so that a single large file can be processed in parallel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated only once. Looping over a plain binary column copies it per iteration."""
    return F.transform(F.array(value), func)[0]


def split_into_chunks(
    content: Column | str, boundary_pattern: str, chunk_size: int
) -> Column:
    """Split a binary value into an array of chunks of about ``chunk_size`` bytes.

    ``boundary_pattern`` matches the last byte of a chunk. It treats each byte as one character and cannot look behind
    the previous multiple of ``chunk_size``. If it finds no boundary, the chunk is extended.
    """

    def build_chunks(data: Column) -> Column:
        def find_boundary(offset: Column) -> Column:
            segment = F.decode(F.substring(data, offset + 1, chunk_size), "ISO-8859-1")
            return bind_once(
                F.regexp_instr(segment, F.lit(boundary_pattern)),
                lambda match_pos: F.when(match_pos > 0, offset + match_pos),
            )

        offsets = F.array_remove(
            F.sequence(F.lit(0), F.length(data), F.lit(chunk_size)), 0
        )
        return bind_once(
            F.array_compact(F.transform(offsets, find_boundary)),
            lambda boundaries: split_at(data, boundaries),
        )

    def split_at(data: Column, boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, F.length(data))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )

    return bind_once(content, build_chunks)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, for work that costs more per byte than AQE assumes."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_and_repartition_chunks(files: DataFrame, chunks: Column) -> DataFrame:
    """Explode a ``split_into_chunks`` array into ``file_id``, ``chunk_no`` and ``chunk`` rows, then repartition."""
    return spread(
        files.select("file_id", F.posexplode(chunks).alias("chunk_no", "chunk")),
        "file_id",
        "chunk_no",
    )
