"""Merge incoming file data into the stored tables.

Conflicts are resolved in favor of the latest file, based on the ``version`` of the incoming and stored rows rather than
arrival order. Each merge is therefore idempotent and independent of how files are ordered or split across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.money import to_money, sum_money
from orderledger.functions.text import to_sql_list
from orderledger.operators import conform
from orderledger.operators.groups import join_lookup
from orderledger.operators.versions import (
    MAX_VERSION,
    MIN_VERSION,
    load_order_key,
    supersedes,
)
from orderledger.rules import RuleBook
from orderledger.schemas import EXTERNAL_IDS_TYPE
from orderledger.settings import BUCKETS, DAY_TOTAL, Settings
from orderledger.sources.feed import accepted, union_all

_COMMON_FEED_COLUMNS = (
    "batch_id",
    "source",
    "order_date",
    "order_ts",
    "amount_ex_vat",
    "amount_inc_vat",
    "is_free",
    "staff",
    "lead_intro",
    "name_raw",
    "phone",
    "address",
    "province",
    "postcode",
    "external_ids",
)
# Columns supplied by a single feed, mapped to their version column. Files from other feeds leave them unchanged.
_FEED_SPECIFIC_COLUMNS = {
    "mc_order_no": "tracking_version",
    "tracking_no": "tracking_version",
    "source_channel": "channel_version",
}
_FEED_BY_VERSION_COLUMN = {"tracking_version": "warehouse", "channel_version": "legacy"}
# Entry columns read by ``latest_orders``, ``lineage`` and ``tracking_patches``, in addition to ``version``.
ENTRY_COLUMNS = (
    "feed",
    "outcome",
    "source_key",
    "order_id",
    *_COMMON_FEED_COLUMNS,
    *_FEED_SPECIFIC_COLUMNS,
)
LINEAGE_COLUMNS = (
    "feed",
    "outcome",
    "batch_id",
    "sheet_no",
    "source_row",
    "source_key",
    "order_id",
    "order_date",
    "amount_inc_vat",
    "raw_field",
    "raw_values",
    "source",
    "staff",
    "lead_intro",
)
PATCH_COLUMNS = (
    "feed",
    "outcome",
    "order_id",
    "batch_id",
    "source_key",
    "mc_order_no",
    "tracking_no",
)
# Columns stored on lines, links and lineage only to support later merges.
METADATA_COLUMNS = ("version", "filed_under", "is_retired")
IS_PRE_RECONCILED = "data_state = 'pre_reconciled'"
IS_ACTIVE = "is_retired IS NOT true"
_PROVENANCE_COLUMNS = (
    "feed",
    "file_name",
    "sheet_no",
    "source_row",
    "raw_field",
    "raw_inc_vat",
)
_CHANGE_TYPE_EXPR = "CASE WHEN old._present IS NULL THEN 'inserted' WHEN new._present THEN 'updated' ELSE 'kept' END AS change"


def _with_optional_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add a typed null column for each named column that none of the loaded feeds provides."""
    existing_columns = df.columns
    null_columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
        if name not in existing_columns
    ]
    return df.selectExpr("*", *null_columns)


def _full_outer_join(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join with the sides aliased as ``old`` and ``new``, each with a ``_present`` flag."""
    old, new = (df.withColumn("_present", F.lit(True)) for df in (stored, incoming))
    return old.alias("old").join(new.alias("new"), list(keys), "full")


def _is_newer(version_column: str = "version") -> str:
    return supersedes(f"new.{version_column}", f"old.{version_column}")


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert on ``keys``, overwriting only the columns in ``incoming`` (even with null), and add a ``change`` column.

    If ``incoming`` has a ``version`` column, stored rows with a later version are left unchanged.
    """
    update_columns = set(incoming.columns) - set(keys)
    update_condition = _is_newer() if "version" in update_columns else "new._present"
    columns = [
        (
            f"IF(_wins, new.{name}, old.{name}) AS {name}"
            if name in update_columns
            else name
        )
        for name in stored.columns
    ]
    return (
        _full_outer_join(stored, incoming, keys)
        .selectExpr("*", f"{update_condition} AS _wins")
        .selectExpr(*columns, _CHANGE_TYPE_EXPR)
    )


def latest_orders(
    entries: DataFrame, file_names: DataFrame, rules: RuleBook, settings: Settings
) -> DataFrame:
    """Return the latest version of each accepted order, with contact details and attribution conformed.

    ``known_since`` is the version of the earliest chat file containing the order. Conforming runs after deduplication,
    so it is done once per order rather than once per duplicate.
    """

    def version_for_feed(feed: str) -> str:
        return f"IF(feed = '{feed}', version, NULL)"

    string_columns = dict.fromkeys(
        ["province", "postcode", *_FEED_SPECIFIC_COLUMNS], "STRING"
    )
    orders = _with_optional_columns(
        accepted(entries), external_ids=EXTERNAL_IDS_TYPE, **string_columns
    )
    version_aggs = (
        f"max({version_for_feed(feed)}) AS {version}"
        for version, feed in _FEED_BY_VERSION_COLUMN.items()
    )
    feed_specific_aggs = (
        f"max_by({name}, IF(feed = '{_FEED_BY_VERSION_COLUMN[version]}', _turn, NULL)) AS {name}"
        for name, version in _FEED_SPECIFIC_COLUMNS.items()
    )
    latest = (
        orders.withColumn("_turn", F.struct("version", "source_key"))
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct("feed", "version", *_COMMON_FEED_COLUMNS), "_turn").alias(
                "latest"
            ),
            *map(
                F.expr,
                (
                    *version_aggs,
                    *feed_specific_aggs,
                    f"nvl(min({version_for_feed('chat')}), {MAX_VERSION}) AS known_since",
                ),
            ),
        )
        .select(
            "order_id",
            "latest.*",
            *_FEED_SPECIFIC_COLUMNS,
            *_FEED_BY_VERSION_COLUMN,
            "known_since",
        )
    )
    with_file_name = join_lookup(
        latest,
        file_names.withColumnRenamed("file_name", "loaded_from"),
        ["feed", "batch_id"],
        "left",
    )
    with_phone = conform.with_clean_phone(
        conform.with_attribution(with_file_name, rules),
        strict=settings.strict_country_code,
    )
    return conform.with_resolved_address(with_phone, rules).withColumn(
        "data_state", F.lit("raw")
    )


def upsert_orders(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest_orders`` into the order table and add ``change``. Each column takes its latest file's value.

    Cancellation fields are preserved, as are external ids that an order had before any file wrote to it. The exception
    is an order from a reloaded day sheet: nothing is preserved, because its id may now refer to a different order.
    """
    joined = _full_outer_join(stored, latest, ["order_id"]).selectExpr(
        "*",
        *(
            f"{_is_newer(version)} AS _new_{version}"
            for version in ("version", *_FEED_BY_VERSION_COLUMN)
        ),
        "_new_version AND new.version.is_day_sheet AND NOT new.version <=> old.version AS _is_reloaded",
        "nvl(array_except(old.external_ids, old.loaded_ids), old.external_ids) AS _unloaded",
        "IF(size(_unloaded) > 0 AND NOT _is_reloaded, _unloaded, NULL) AS _first_ids",
    )
    versioned_columns = {
        **_FEED_SPECIFIC_COLUMNS,
        **{version: version for version in _FEED_BY_VERSION_COLUMN},
    }
    id_exprs = {
        "external_ids": "coalesce(array_union(_first_ids, new.external_ids), _first_ids, new.external_ids)",
        "loaded_ids": "nvl(array_except(new.external_ids, _first_ids), new.external_ids)",
    }
    overrides = {
        "order_id": "order_id",
        "is_cancelled": "NOT _is_reloaded AND old.is_cancelled IS true",
        "cancel_gross": "IF(_is_reloaded, NULL, old.cancel_gross)",
        "is_retired": "old.is_retired",
        "known_since": "IF(old._present AND old.known_since IS NULL, NULL, least(old.known_since, new.known_since))",
        **{
            name: f"IF(_new_version, {expr}, old.{name})"
            for name, expr in id_exprs.items()
        },
        **{
            name: f"IF(_is_reloaded OR _new_{version}, new.{name}, old.{name})"
            for name, version in versioned_columns.items()
        },
    }
    columns = [
        f"{overrides.get(name, f'IF(_new_version, new.{name}, old.{name})')} AS {name}"
        for name in stored.columns
    ]
    return joined.selectExpr(*columns, _CHANGE_TYPE_EXPR)


def tracking_patches(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``applied`` and ``lost`` patch counts per order, with the latest applied patch's file and numbers.

    Patches are update-only. A patch counts as ``lost`` unless its order was stored before any file was loaded or
    appears in an earlier chat file.
    """
    known_orders = stored.selectExpr(
        "order_id", f"nvl(known_since, {MIN_VERSION}) AS since"
    ).union(accepted(entries).where("feed = 'chat'").select("order_id", "version"))
    first_seen = (
        known_orders.where("startswith(order_id, 'PK-')")
        .groupBy("order_id")
        .agg(F.min("since").alias("since"))
    )
    patches = join_lookup(
        entries.where("outcome = 'patch'"), first_seen, ["order_id"], "left"
    ).selectExpr(
        "*",
        "coalesce(since <= version, false) AS applies",
        "IF(applies, struct(version, source_key), NULL) AS turn",
    )
    return patches.groupBy("order_id").agg(
        F.expr("count_if(applies) AS applied"),
        F.expr("count_if(NOT applies) AS lost"),
        *[
            F.max_by(name, "turn").alias(name)
            for name in ("batch_id", "mc_order_no", "tracking_no", "version")
        ],
    )


def apply_patches(orders: DataFrame, patches: DataFrame) -> DataFrame:
    """Update the warehouse and tracking numbers of patched orders, unless a later file has already set them."""
    patch_struct = (
        "struct(mc_order_no, tracking_no, version AS tracking_version) AS _patch"
    )
    applied = patches.where("applied > 0").selectExpr("order_id", patch_struct)
    is_newer = supersedes("_patch.tracking_version", "tracking_version")
    updates = {
        name: F.expr(f"IF({is_newer}, _patch.{name}, {name})")
        for name in ("mc_order_no", "tracking_no", "tracking_version")
    }
    return orders.join(applied, "order_id", "left").withColumns(updates).drop("_patch")


def get_unmatched_patches(entries: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the latest patch for each order with none applied. It will apply if an earlier chat file arrives late."""
    unmatched = entries.where("outcome = 'patch'").join(
        patches.where("applied = 0"), "order_id", "left_semi"
    )
    latest = F.max_by(
        F.struct(*PATCH_COLUMNS, "version"), F.struct("version", "source_key")
    )
    return unmatched.groupBy("order_id").agg(latest.alias("latest")).select("latest.*")


def get_day_sheet_scope(entries: DataFrame) -> DataFrame:
    """Summarize pending day sheets per date: the file count, and the latest file with its order count and amount."""
    per_file = (
        accepted(entries)
        .where("feed = 'day_sheet'")
        .groupBy("order_date", "batch_id", "version")
        .agg(
            F.count("*").alias("new_orders"),
            sum_money("amount_inc_vat").alias("new_amount"),
        )
    )
    return per_file.groupBy("order_date").agg(
        F.max_by("batch_id", "version").alias("batch_id"),
        F.count("*").alias("files"),
        *[
            F.max_by(name, "version").alias(name)
            for name in ("new_orders", "new_amount")
        ],
    )


def day_sheet_owners(entries: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Return the latest day sheet for each ``order_date``, across ``entries`` and the existing ``owners``."""
    sheets = (
        accepted(entries)
        .where("feed = 'day_sheet'")
        .select("order_date", "batch_id", "version")
    )
    return (
        (sheets if owners is None else sheets.unionByName(owners))
        .groupBy("order_date")
        .agg(
            F.max_by("batch_id", "version").alias("batch_id"),
            F.max("version").alias("version"),
        )
    )


def get_orders_in_scope(stored: DataFrame, scope: DataFrame) -> DataFrame:
    """Return day sheet orders on reloaded dates. Their ids aren't stable across reloads, so they can't be upserted."""
    return join_lookup(
        stored.where("source = 'day_sheet'"),
        scope.select("order_date"),
        ["order_date"],
        "left_semi",
    )


def with_retired_flag(orders: DataFrame, owners: DataFrame) -> DataFrame:
    """Set ``is_retired`` on day sheet orders that aren't from the latest day sheet for their date.

    This is a soft delete: retired orders are excluded from all reports but stay visible to merges, so that an older,
    late-arriving file can't restore them.
    """
    # Safe to broadcast: owners has one row per calendar day.
    with_owner = orders.join(
        F.broadcast(owners.selectExpr("order_date", "version AS _owner")),
        "order_date",
        "left",
    )
    is_retired = (
        "source = 'day_sheet' AND _owner IS NOT NULL AND NOT version <=> _owner"
    )
    return with_owner.withColumn("is_retired", F.when(F.expr(is_retired), True)).select(
        orders.columns
    )


def align_with_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Set ``filed_under`` on lines, links or lineage to the parent order's date, and retire stale rows.

    A row is stale if its order is retired, or if the order is from a day sheet and the row is from a different file.
    Rows with no match in ``orders`` are unchanged.
    """
    parent_orders = orders.selectExpr(
        "order_id AS _order_id", "struct(order_date, version, is_retired) AS _order"
    )
    is_retired = "_order.is_retired OR _order.version.is_day_sheet AND NOT version <=> _order.version"
    updates = {
        "filed_under": F.expr("nvl2(_order, _order.order_date, filed_under)"),
        "is_retired": F.expr(f"nvl2(_order, IF({is_retired}, true, NULL), is_retired)"),
    }
    return (
        df.join(parent_orders, F.expr("order_id = _order_id"), "left")
        .withColumns(updates)
        .select(df.columns)
    )


def build_scope_report(
    scope: DataFrame, stored: DataFrame, lines: DataFrame
) -> DataFrame:
    """Extend ``get_day_sheet_scope`` with the orders, pre-reconciled orders, lines and amount dropped per date."""
    line_counts = lines.groupBy("order_id").agg(F.count("*").alias("lines"))
    dropped = (
        get_orders_in_scope(stored, scope)
        .join(line_counts, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("dropped_orders"),
            F.expr("count_if(data_state = 'pre_reconciled') AS dropped_pre_reconciled"),
            F.sum("lines").alias("dropped_lines"),
            F.sum("amount_inc_vat").alias("dropped_amount"),
        )
    )
    report = scope.join(dropped, "order_date", "left").withColumn(
        "dropped_amount", to_money("dropped_amount")
    )
    return report.fillna(
        0, ["dropped_orders", "dropped_pre_reconciled", "dropped_lines"]
    )


def get_latest_lines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each order's lines from the latest file that has any, across ``stored`` and ``incoming``.

    An incoming line's ``item_id`` is a negative hash of its source identifiers, so it is stable across replays.
    """
    item_id = F.expr(
        "~shiftrightunsigned(xxhash64(batch_id, group_key, order_id, line_seq), 1)"
    )
    incoming_lines = _with_optional_columns(incoming, group_key="STRING").withColumn(
        "item_id", item_id
    )
    lines = union_all([stored, incoming_lines.withColumn("_is_incoming", F.lit(True))])
    lines = lines.select(
        *stored.columns, F.struct("version", "_is_incoming").alias("_turn")
    )
    latest = lines.groupBy("order_id").agg(F.max("_turn").alias("_turn"))
    return join_lookup(lines, latest, ["order_id", "_turn"], "left_semi").drop("_turn")


def extract_stored_links(orders: DataFrame) -> DataFrame:
    """Explode the orders' ``external_ids`` into ``(system, external_id, order_id)`` rows, dropping empty entries."""
    return orders.select(F.inline("external_ids"), "order_id").where(
        "system != '' AND external_id != ''"
    )


def extract_incoming_links(entries: DataFrame) -> DataFrame:
    valid_entries = _with_optional_columns(
        entries, external_ids=EXTERNAL_IDS_TYPE
    ).where("outcome IN ('accepted', 'patch')")
    return valid_entries.selectExpr(
        "inline(external_ids)",
        "order_id",
        "batch_id AS first_batch_id",
        "batch_id",
        "version",
        "version AS first_version",
        "CAST(NULL AS DATE) AS filed_under",
        "CAST(NULL AS BOOLEAN) AS is_retired",
    )


def upsert_links(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the crosswalk, mapping each external id to its order in the latest file (``batch_id``) that links it.

    ``stored`` holds the existing links. ``first_batch_id`` is null for links that did not originate from a file.
    """
    incoming = extract_incoming_links(entries)
    link_struct = "struct(version, order_id, batch_id, filed_under, is_retired)"
    links = (
        union_all([incoming, stored])
        .groupBy("system", "external_id")
        .agg(
            F.expr(
                f"IF(count(version) > 0, max({link_struct}), min({link_struct})) AS latest"
            ),
            F.expr("min(struct(first_version, first_batch_id)) AS first"),
        )
    )
    return links.select("system", "external_id", "latest.*", "first.*").select(
        incoming.columns
    )


def lineage(entries: DataFrame, file_names: DataFrame, rules: RuleBook) -> DataFrame:
    """Build lineage per accepted order and file: the source cell of the amount and the field mapping as JSON."""
    orders = conform.with_attribution(
        join_lookup(accepted(entries), file_names, ["feed", "batch_id"], "left"), rules
    )
    return orders.selectExpr(
        "feed",
        "batch_id",
        "sheet_no",
        "source_row",
        "order_id",
        "file_name",
        "amount_inc_vat AS raw_inc_vat",
        "raw_field",
        "to_json(struct(source_key, raw_values, staff, owner, lead_intro, channel, team, payment_method)) AS mapping",
        "version",
        "order_date AS filed_under",
        "CAST(NULL AS BOOLEAN) AS is_retired",
    )


def upsert_lineage(
    stored: DataFrame, incoming: DataFrame, entries: DataFrame
) -> DataFrame:
    """Replace the stored lineage of ``entries`` with ``incoming``, keeping the same orders' rows from other files."""
    keys = ["feed", "batch_id", "order_id"]
    return incoming.unionByName(stored.join(accepted(entries), keys, "left_anti"))


def summarize_provenance(lineage_rows: DataFrame) -> DataFrame:
    """Return each order's latest source, its number of source files, and whether its amount differs between them."""
    latest = F.max_by(
        F.struct(*_PROVENANCE_COLUMNS),
        F.struct(load_order_key(), "sheet_no", "source_row"),
    )
    orders = lineage_rows.groupBy("order_id").agg(
        latest.alias("latest"),
        F.count_distinct("feed", "batch_id").alias("files"),
        F.expr("min(raw_inc_vat) != max(raw_inc_vat) AS amount_changed"),
    )
    return orders.select("order_id", "latest.*", "files", "amount_changed")


def upsert_cancellations(
    register: DataFrame, notices: DataFrame, seen_at: Column
) -> DataFrame:
    """Upsert the latest notices, inserting new ones as unmatched. Existing ones keep their match and first-seen time."""
    details = F.struct(*(name for name in notices.columns if name != "cancel_key"))
    latest = notices.groupBy("cancel_key").agg(
        F.max_by(details, "version").alias("latest")
    )
    merged = upsert(register, latest.select("cancel_key", "latest.*"), ["cancel_key"])
    is_new = F.col("change") == "inserted"
    return merged.withColumns(
        {
            "match_status": F.when(is_new, "unmatched").otherwise(
                F.col("match_status")
            ),
            "first_seen_at": F.when(is_new, seen_at).otherwise(F.col("first_seen_at")),
        }
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate incoming parcel events, keeping the ``batch_id`` of the earliest file that contains each one."""
    return events.groupBy("order_id", "event_date", "status").agg(
        F.min_by("batch_id", "version").alias("batch_id")
    )


def get_new_events(event_log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows from ``deduplicate_events`` that are not yet in the event log."""
    keys = ["order_id", "event_date", "status"]
    return incoming.join(event_log.select(keys).distinct(), keys, "left_anti")


def to_delivery_events(events: DataFrame, added_at: Column) -> DataFrame:
    """Convert rows from ``get_new_events``, joined with their ``file_name``, to the ``delivery_events`` schema."""
    event_id = F.expr(
        "~shiftrightunsigned(xxhash64(order_id, event_date, status), 1) AS event_id"
    )
    return events.select(
        event_id,
        "order_id",
        "event_date",
        "status",
        F.col("file_name").alias("note"),
        added_at.alias("added_at"),
    )


def merge_targets(
    figures: DataFrame, reported: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest reported target per date and channel, keeping current targets that later reports omit.

    ``previous`` is the output of the previous merge, which records the source file of each target.
    """
    keys = ["report_date", "channel"]
    source_columns = ["batch_id", "formula_mismatch", "version"]
    if previous is not None:
        reported = union_all(
            [
                reported,
                previous.where("version IS NOT NULL").select(*keys, *source_columns),
            ]
        )
    # An already merged report has a null amount here, and takes precedence over a replay of the same version.
    latest = F.max_by(
        F.struct("target_inc_vat", *source_columns),
        F.struct("version", F.isnull("target_inc_vat")),
    )
    latest_targets = (
        reported.groupBy(keys).agg(latest.alias("latest")).select(*keys, "latest.*")
    )
    current_targets = figures.where("kind = 'target'").selectExpr(
        "report_date", "ref AS channel", "amount AS stored"
    )
    return current_targets.join(latest_targets, keys, "full").selectExpr(
        *keys,
        "coalesce(target_inc_vat, stored) AS target_inc_vat",
        *source_columns,
        "target_inc_vat IS NOT NULL AND NOT target_inc_vat <=> stored AS changed",
    )


def get_changed_target_dates(targets: DataFrame) -> DataFrame:
    """Return the ``order_date`` values affected by the changed rows of ``merge_targets``."""
    return targets.where("changed").selectExpr("report_date AS order_date")


def to_revenue_inputs(targets: DataFrame, inputs: DataFrame) -> DataFrame:
    """Convert changed rows of ``merge_targets``, joined with their ``file_name``, to new ``revenue_inputs`` rows.

    Each date and channel has a unique offset above the maximum stored id, which avoids global row numbering.
    ``after_input_id`` is the maximum id assigned by external systems so far.
    """
    channels = (DAY_TOTAL, *BUCKETS)
    day_index = "datediff(report_date, DATE'0001-01-01')"
    channel_index = f"array_position(array{to_sql_list(channels)}, channel)"
    id_offset = f"{day_index} * {len(channels)}L + {channel_index}"
    max_id = inputs.agg(F.zeroifnull(F.max("input_id"))).scalar()
    max_external_id = (
        inputs.where("after_input_id IS NULL")
        .agg(F.ifnull(F.max("input_id"), F.lit(-(2**63))))
        .scalar()
    )
    return targets.where("changed").select(
        (max_id + F.expr(id_offset)).alias("input_id"),
        F.lit("target").alias("kind"),
        F.expr("channel AS ref"),
        "report_date",
        F.expr("target_inc_vat AS amount"),
        F.expr("file_name AS source_file"),
        max_external_id.alias("after_input_id"),
    )
