"""Write steps shared by every load: insert missing dimension members, then upsert facts.

This order preserves referential integrity. Both steps are idempotent, so an interrupted load
can be completed by rerunning it.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count_if, when

from musterbook.functions.dates import build_calendar_attributes, utc_timestamp_literal
from musterbook.functions.spelling import CURRENT_RULES, Rules
from musterbook.model import (
    DIMENSIONS,
    FACTORY,
    FACT_GRAIN,
    MEASURES,
    NATURAL_KEYS,
    SOURCE_COLUMNS,
    TIME,
    Dimension,
)
from musterbook.operators.dimensions import (
    extract_distinct_members,
    find_new_members,
    resolve_members,
)
from musterbook.operators.facts import upsert_facts
from musterbook.operators.frames import (
    SizedFrame,
    row_size_bytes,
    is_within_broadcast_limit,
    join_salted,
    measure,
    prefilter_by_keys,
    all_not_null,
)
from musterbook.operators.keys import assign_surrogate_keys
from musterbook.runtime import run_concurrently
from musterbook.sources.warehouse import Warehouse

# At this size, avoiding a shuffle of the dimension is worth an extra pass over a much smaller batch.
LARGE_DIMENSION_ROWS = 100_000
# Overwrite a batch's date partitions if it has at least this share of the expected fact count for that many dates.
REWRITE_SHARE = 0.25


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    candidates: DataFrame,
    now: datetime | None = None,
) -> int:
    """Insert the ``candidates`` missing from the dimension and return the number inserted.

    ``candidates`` must be distinct. Existing members are never updated.
    """
    table = warehouse.dimensions[dimension]
    missing = find_new_members(candidates, table.read(), dimension)
    members = assign_surrogate_keys(
        missing, dimension.id, dimension.key, warehouse.highest_id(dimension)
    )
    return table.append(members.withColumn("created_at", utc_timestamp_literal(now)))


class StarLoad:
    """Load one validated batch. ``summary`` must include dates, have at most ``rows`` rows, and be cheap to reread.

    ``dates`` is passed separately because an empty report still adds its date. The constructor resolves surrogate
    keys for all existing and new members, reading each dimension once and writing nothing.
    """

    def __init__(
        self, warehouse: Warehouse, summary: DataFrame, rows: int, dates: DataFrame
    ):
        self._warehouse = warehouse
        self._summary = summary
        self._rows = rows
        existing = {dimension: self._stored(dimension) for dimension in DIMENSIONS}
        members = resolve_members(
            summary,
            dates,
            existing,
            {dim: warehouse.highest_id(dim) for dim in DIMENSIONS},
        )
        metrics = {}
        for dimension in DIMENSIONS:
            in_dimension = col("dimension") == dimension.name
            metrics[f"new_{dimension.name}"] = count_if(in_dimension & col("is_new"))
            metrics[dimension.name] = F.sum(
                when(in_dimension, row_size_bytes(members.select("id", *dimension.key)))
            )
        self._members = measure(members, **metrics)

    def _stored(self, dimension: Dimension) -> DataFrame:
        table = self._warehouse.dimensions[dimension]
        if dimension != TIME and table.max_rows() >= max(
            LARGE_DIMENSION_ROWS, 2 * self._rows
        ):
            return prefilter_by_keys(
                table.read(), self._summary, dimension.key, self._rows
            )
        return table.read()

    def _resolved(self, dimension: Dimension) -> DataFrame:
        members = self._members.frame.filter(col("dimension") == dimension.name)
        return members.selectExpr(
            *dimension.key, f"id AS {dimension.id}", "is_new", "uses"
        )

    def add_members(
        self,
        order_by: Sequence[str],
        rules: Rules = CURRENT_RULES,
        now: datetime | None = None,
    ) -> None:
        """Insert new members into all four dimensions. New factories use their first row in ``order_by`` order."""

        def insert_members(dimension: Dimension) -> None:
            if not self._members.figures[f"new_{dimension.name}"]:
                self._warehouse.dimensions[dimension].create()
                return
            members = self._resolved(dimension).filter("is_new")
            if dimension == TIME:
                members = members.withColumns(build_calendar_attributes("date"))
            if dimension == FACTORY:
                factories = extract_distinct_members(
                    self._summary.filter("describes"), FACTORY, order_by, rules
                )
                members = factories.join(members, list(FACTORY.key)).withColumn(
                    "created_at", utc_timestamp_literal(now)
                )
            self._warehouse.dimensions[dimension].append(members)

        run_concurrently(
            self._warehouse.spark,
            [partial(insert_members, dimension) for dimension in DIMENSIONS],
        )

    def locate(self, facts: DataFrame) -> SizedFrame:
        """Look up surrogate keys for the batch's ``facts`` (one row per date and natural key). Modifies no tables."""
        facts = facts.filter(all_not_null(NATURAL_KEYS))
        for dimension in DIMENSIONS:
            key_lookup = self._resolved(dimension).drop("is_new")
            if is_within_broadcast_limit(self._members.figures[dimension.name]):
                facts = facts.join(
                    broadcast(key_lookup.drop("uses")), list(dimension.key)
                )
            else:
                facts = join_salted(
                    facts, key_lookup, dimension.key, "uses", ["date", *NATURAL_KEYS]
                ).drop("uses")
        # Collecting the distinct dates is safe: their number depends on the date range, not the data volume.
        return measure(
            facts.select(*FACT_GRAIN, *MEASURES, *SOURCE_COLUMNS),
            dates=collect_set("time_id"),
        )

    def upsert(self, incoming: SizedFrame) -> None:
        """Upsert facts from ``locate``. Large batches overwrite date partitions; small ones write only changed rows."""
        table = self._warehouse.facts
        time_ids = list(incoming.figures["dates"])
        if not time_ids:
            return
        existing = table.read(lineage=True, partitions=time_ids)
        merged = upsert_facts(
            existing,
            incoming.frame,
            table.highest("fact_id"),
            is_within_broadcast_limit(incoming.size),
        )
        expected_rows = (
            table.max_rows()
            * len(time_ids)
            / self._warehouse.dimensions[TIME].max_rows()
        )
        if incoming.rows < REWRITE_SHARE * expected_rows:
            table.patch(merged.filter("is_changed"))
        else:
            table.overwrite_partitions(merged, rebalance=len(time_ids) > 1)
