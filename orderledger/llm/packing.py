"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a queue of tokens, scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each round, a
queue receives its share of one window as its quantum, sends as many whole tokens as that allows, and carries the
remainder over as its deficit. The output forms a single token stream, which is split into sequences.
Sources in the shared queue are interleaved within its output for each round, so each keeps its own share.

Documents can be split at any token, so the scheduler state after any round has a closed form. Each task computes the
deficits left by all earlier partitions directly, so tasks run independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger import scratch
from orderledger.llm.arrays import (
    RaggedArray,
    expand_counts,
    lengths_to_offsets,
    run_start_mask,
    slices_by_size,
)
from orderledger.llm.batches import select_id_and_text, sort_with_text_hash, map_batches
from orderledger.llm.tokenizing import ID_TYPE, get_encoder_factory

PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
_TOKENIZED_SCHEMA = (
    "doc_id long, source string, before long, doc_tokens long, id_bytes int, ids binary"
)
# Quanta and deficits are fixed-point (units of 1/65536 token), exact in 64 bits for up to 2**47 tokens per queue.
_FRACTION_BITS = 16
_TOKENS_PER_SLICE = 2**20


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A deficit round-robin schedule for queues that hold ``totals`` tokens and receive ``quanta`` per round."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def for_mixture(
        cls, totals: np.ndarray, shares: np.ndarray, window_tokens: int
    ) -> RoundRobinSchedule:
        """Build a schedule for ``shares``. Each queue gets at least one token per round, so all queues drain."""
        shares = np.where(totals > 0, shares, 0)
        tokens_per_round = np.maximum(window_tokens * (shares / (shares.sum() or 1)), 1)
        return cls(
            totals, np.rint(tokens_per_round * 2**_FRACTION_BITS).astype(np.int64)
        )

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue sends the token at ``token_idx``."""
        return (((token_idx + 1) << _FRACTION_BITS) - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, n_rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue sends in the first ``n_rounds`` rounds: its accumulated quanta minus its deficit."""
        n_rounds = np.minimum(n_rounds, self.round_of(queue, self.totals[queue]) + 1)
        return np.minimum(
            n_rounds * self.quanta[queue] >> _FRACTION_BITS, self.totals[queue]
        )

    def runs(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents, given by their offsets within their queues, into runs that are contiguous in the stream.

        Returns each run's document index, its offset in that document, and its position in the stream.
        """
        first_rounds = self.round_of(queues, offsets)
        doc_idx, round_offset = expand_counts(
            self.round_of(queues, offsets + lengths - 1) - first_rounds + 1
        )
        queue = queues[doc_idx]
        round_idx = first_rounds[doc_idx] + round_offset
        own_sent = np.maximum(self.sent(queue, round_idx), offsets[doc_idx])
        others_sent = np.zeros(len(doc_idx), np.int64)
        for other_queue in np.flatnonzero(self.totals):
            others_sent += self.sent(other_queue, round_idx + (other_queue < queue)) * (
                other_queue != queue
            )
        is_run_start = (round_offset == 0) | run_start_mask(others_sent)
        return (
            doc_idx[is_run_start],
            (own_sent - offsets[doc_idx])[is_run_start],
            (own_sent + others_sent)[is_run_start],
        )


@dataclass(frozen=True)
class SharedQueue:
    """The interleaving of sources in queue 0 of ``schedule``. ``offsets`` holds their cumulative token counts.

    The queue's output is recursively bisected between two halves of its sources, in proportion to their totals, down
    to single sources. Each split has an error of less than one token, and the cost grows only with the tree depth.
    """

    schedule: RoundRobinSchedule
    offsets: np.ndarray

    def round_of(self, source: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the round in which a source sends the token at ``token_idx``."""
        for lower_total, group_total, is_upper in self._halves(source, self._levels):
            scaled_idx = (
                -_mul_div(
                    -token_idx - 1,
                    group_total,
                    np.where(is_upper, group_total, lower_total),
                )
                - 1
            )
            token_idx = _mul_div(
                scaled_idx,
                group_total,
                np.where(is_upper, group_total - lower_total, group_total),
            )
        return self.schedule.round_of(0, token_idx)

    def sent(
        self, source: np.ndarray, n_rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens sent in the first ``n_rounds`` rounds by a source, and by all preceding sources."""
        own_sent = self.schedule.sent(0, n_rounds)
        preceding_sent = np.zeros_like(n_rounds)
        for lower_total, group_total, is_upper in self._halves(
            source, self._levels[::-1]
        ):
            lower_sent = _mul_div(own_sent, lower_total, group_total)
            own_sent = np.where(is_upper, own_sent - lower_sent, lower_sent)
            preceding_sent = preceding_sent + lower_sent * is_upper
        return own_sent, preceding_sent

    def runs(
        self, sources: np.ndarray, source_offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents, given by their offsets within their sources, into runs that are contiguous in the queue.

        Returns each run's document index, its offset in that document, and its position in the queue.
        """
        first_rounds = self.round_of(sources, source_offsets)
        n_rounds = (
            self.round_of(sources, source_offsets + lengths - 1) - first_rounds + 1
        )
        doc_idx, step = expand_counts(np.minimum(n_rounds, lengths))
        source = sources[doc_idx]
        doc_start = source_offsets[doc_idx]
        round_idx = first_rounds[doc_idx] + step
        # A small source sends nothing in most rounds, so derive its rounds from its tokens instead.
        is_sparse = (n_rounds > lengths)[doc_idx]
        round_idx[is_sparse] = self.round_of(
            source[is_sparse], (doc_start + step)[is_sparse]
        )

        (own_sent, preceding_sent), (own_sent_after, preceding_sent_after) = self.sent(
            source, round_idx
        ), self.sent(source, round_idx + 1)
        others_sent = (
            self.schedule.sent(0, round_idx)
            - own_sent
            + preceding_sent_after
            - preceding_sent
        )
        active = np.flatnonzero(own_sent_after > own_sent)
        run_starts = active[
            run_start_mask(doc_idx[active]) | run_start_mask(others_sent[active])
        ]
        own_sent = np.maximum(own_sent, doc_start)
        return (
            doc_idx[run_starts],
            (own_sent - doc_start)[run_starts],
            (own_sent + others_sent)[run_starts],
        )

    @property
    def _levels(self) -> range:
        return range((len(self.offsets) - 2).bit_length())

    def _halves(
        self, source: np.ndarray, levels: range
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each level, yield the source group's lower-half and total token counts, and an upper-half flag."""
        for level in levels:
            group_start = source >> (level + 1) << (level + 1)
            start, middle, stop = (
                self.offsets.take(group_start + (half << level), mode="clip")
                for half in range(3)
            )
            yield middle - start, stop - start, source >> level & 1 == 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    shares: Mapping[str, float] | None = None,
    sequence_length: int = 2048,
    window_sequences: int = 1,
    end_id: int = 1,
    max_queues: int = 64,
    max_sources: int = 2**14,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and assign every token to exactly one piece of one sequence.

    A piece is ``length`` tokens from ``start`` in its document, placed at ``offset`` in sequence ``sequence_id``.
    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. Only the last sequence can be partial. The
    result is independent of how ``docs`` is partitioned, and a skewed source is distributed across many tasks.

    Each window of ``window_sequences`` sequences follows the target mixture; wider windows split documents less often.
    ``shares`` maps sources to fractions of the mixture, and all unlisted sources share one queue with the remainder.
    When a queue is exhausted, the others keep their relative ratios. By default, the ``max_queues`` largest sources by
    token count get dedicated queues and the target is the corpus mixture, so all queues finish together. The shared
    queue mixes its sources in proportion to their token counts. Sources beyond the ``max_sources`` largest contribute
    far less than one token per window; those adjacent by name combine their shares and are packed sequentially.

    Each source is ordered by ``doc_id``, nulls first. Rows with duplicate ids are all packed, ordered by text hash.
    A null source goes to the shared queue. A null or empty text produces only ``end_id``, and a long text spans
    multiple sequences. Other columns are ignored. Empty input returns an empty result.
    """
    if shares is not None and (
        min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError("shares must not be negative or add up to more than 1")
    texts = select_id_and_text(docs, F.col("source").cast("string").alias("source"))
    configured_sources = sorted(shares or ())
    tokenized = _tokenize_in_source_order(texts, tokenizer_file, end_id)

    partition_sizes, source_sizes, queues, is_unnamed = _count_tokens(
        tokenized, configured_sources, max(max_sources, max_queues)
    )
    if shares is None:
        size_order = np.argsort(-source_sizes, kind="stable")
        top_sources = np.sort(size_order[~is_unnamed[size_order]][:max_queues])
        queues[top_sources] = np.arange(len(top_sources)) + 1
    totals = _sum_by_group(queues, source_sizes, len(configured_sources) + 1)
    partition_starts = lengths_to_offsets(partition_sizes)
    source_starts = lengths_to_offsets(source_sizes)
    target_shares = (
        totals
        if shares is None
        else np.array(
            [max(1 - sum(shares.values()), 0), *map(shares.get, configured_sources)]
        )
    )
    schedule = RoundRobinSchedule.for_mixture(
        totals, target_shares, sequence_length * window_sequences
    )
    shared_queue = SharedQueue(
        schedule, lengths_to_offsets(source_sizes * (queues == 0))
    )

    def compute_runs(
        doc_starts: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sources = np.searchsorted(source_starts, doc_starts, "right") - 1
        source_offsets = doc_starts - source_starts[sources]
        lengths = np.diff(doc_offsets)
        shared_docs = np.flatnonzero(queues[sources] == 0)
        dedicated_docs = np.flatnonzero(queues[sources])
        doc_idx, starts, queue_offsets = shared_queue.runs(
            sources[shared_docs], source_offsets[shared_docs], lengths[shared_docs]
        )
        queue_runs = np.hstack(
            [
                [shared_docs[doc_idx], starts, queue_offsets],
                [
                    dedicated_docs,
                    np.zeros_like(dedicated_docs),
                    source_offsets[dedicated_docs],
                ],
            ]
        )
        doc_idx, starts, queue_offsets = queue_runs[
            :, np.argsort(queue_runs[0], kind="stable")
        ]
        lengths = np.diff(doc_offsets[doc_idx] + starts, append=doc_offsets[-1])
        run_idx, run_offsets, positions = schedule.runs(
            queues[sources[doc_idx]], queue_offsets, lengths
        )
        return doc_idx[run_idx], starts[run_idx] + run_offsets, positions

    def split_batch(batch: pa.RecordBatch) -> Sequence:
        doc_starts = (
            partition_starts[batch["part"].to_numpy()] + batch["before"].to_numpy()
        )
        token_ids = RaggedArray.from_arrow(batch["ids"], f"<u{batch['id_bytes'][0]}")
        doc_idx, starts, positions = compute_runs(doc_starts, token_ids.offsets)
        ends = positions + np.diff(
            token_ids.offsets[doc_idx] + starts, append=len(token_ids.values)
        )
        run_idx, piece_idx = expand_counts(
            (ends - 1) // sequence_length - positions // sequence_length + 1
        )
        sequence_ids = positions[run_idx] // sequence_length + piece_idx
        piece_starts = np.maximum(positions[run_idx], sequence_ids * sequence_length)
        lengths = (
            np.minimum(ends[run_idx], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        return (
            *batch.select(["doc_id", "source", "doc_tokens"])
            .take(doc_idx[run_idx])
            .columns,
            starts[run_idx] + piece_starts - positions[run_idx],
            lengths,
            sequence_ids,
            piece_starts % sequence_length,
            RaggedArray.from_lengths(
                token_ids.values.astype(ID_TYPE), lengths
            ).to_binary(),
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["doc_tokens"].to_numpy(), _TOKENS_PER_SLICE
            ):
                yield split_batch(batch[row_slice])

    return map_batches(tokenized, split_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` pieces into one row per sequence.

    Each row has ``n_tokens``, the token ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces. A short sequence
    is padded to ``sequence_length``, unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
            sequence_length
        )
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids,
            padded_bytes.cast("int"),
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _mul_div(
    values: np.ndarray, multiplier: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute ``values * multiplier // divisor``. The products may overflow, but their small difference is exact."""
    estimate = (values * (multiplier / divisor)).astype(np.int64)
    return estimate + (values * multiplier - estimate * divisor) // divisor


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    sums = np.zeros(max(groups.max(initial=-1) + 1, min_groups), np.int64)
    np.add.at(sums, groups, values)
    return sums


def _count_tokens(
    tokenized: DataFrame, configured_sources: Sequence[str], max_sources: int
) -> tuple[np.ndarray, ...]:
    """Count the tokens per partition and per source.

    Returns the partition sizes, the source sizes, each source's one-based index in ``configured_sources`` (0 if
    absent), and a mask of unnamed sources.

    Only ``configured_sources`` and the ``max_sources`` largest other sources are collected to the driver. The rest
    fill the gaps between them in the sorted corpus, and each gap is treated as a single unnamed source.
    """
    token_count = F.sum("doc_tokens").alias("tokens")
    source = F.col("source")
    partition_sizes = _sum_by_group(
        *(
            column.to_numpy()
            for column in tokenized.groupBy("part").agg(token_count).toArrow()
        )
    )
    queue_id = F.zeroifnull(
        F.array_position(F.lit(list(configured_sources)).cast("array<string>"), source)
    )
    source_stats = tokenized.groupBy(source).agg(
        token_count, F.min(F.struct("part", "before")).alias("first")
    )
    top_sources = source_stats.orderBy(queue_id == 0, F.desc("tokens"), source).limit(
        len(configured_sources) + max_sources
    )
    collected = top_sources.select(
        "first.*", "tokens", queue_id, source.isNotNull()
    ).toArrow()
    partition_ids, partition_offsets, sizes, queue_ids, has_name = (
        column.to_numpy() for column in collected
    )

    starts = lengths_to_offsets(partition_sizes)[partition_ids] + partition_offsets
    bounds = np.unique(
        np.concatenate([[0, partition_sizes.sum()], starts, starts + sizes])
    )
    segment_idx = np.searchsorted(bounds, starts)
    n_segments = len(bounds) - 1
    queue_ids, has_name = (
        _sum_by_group(segment_idx, values, n_segments)
        for values in (queue_ids, has_name)
    )
    return partition_sizes, np.diff(bounds), queue_ids, has_name == 0


def _tokenize_in_source_order(
    texts: DataFrame, tokenizer_file: str | None, end_id: int
) -> DataFrame:
    """Tokenize the sorted corpus, adding each document's partition id (``part``) and token offset in it (``before``).

    Range partition boundaries are sampled, so the result must be materialized to keep them stable.
    """
    get_encoder = get_encoder_factory(texts.sparkSession, tokenizer_file, end_id)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        token_offset = 0
        for batch in batches:
            token_ids = get_encoder()(batch["text"])
            keys = batch.select(["doc_id", "source"])
            id_bytes = np.full(len(token_ids), token_ids.values.itemsize)
            yield *keys.columns, token_offset + token_ids.offsets[
                :-1
            ], token_ids.lengths, id_bytes, token_ids.to_binary()
            token_offset += len(token_ids.values)

    tokenized = map_batches(
        sort_with_text_hash(texts, "source", "doc_id"),
        tokenize_partition,
        _TOKENIZED_SCHEMA,
    )
    return scratch.materialize(tokenized.withColumn("part", F.spark_partition_id()))
