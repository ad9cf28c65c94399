"""Report archive history that the star schema does not retain: duplicates, restatements and attribute changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    upper,
    when,
)

from musterbook.model import (
    ARRIVAL_COLUMNS,
    COUNT_FIELDS,
    FACTORY,
    MEASURES,
    NATURAL_KEYS,
    PERCENT_FIELDS,
)
from musterbook.operators.aliases import Aliases
from musterbook.operators.conform import conform_rows
from musterbook.operators.frames import (
    broadcast_if_small,
    join_per_key,
    join_salted,
    last_per_key,
    measure,
    all_not_null,
    to_struct,
    union_all,
    with_previous_value,
)
from musterbook.operators.keys import assign_ordered_keys
from musterbook.operators.reports import (
    FACT_KEY,
    ReportBatch,
    filter_accepted_uploads,
    validate_rows,
    resolve_upload_dates,
    build_import_receipts,
    summarize_validated_rows,
    summarize_reports,
)
from musterbook.runtime import materialize

# Sort order for uploads within one ingestion route.
ARRIVAL_ORDER = ("received_at", "upload_id")
# Maximum number of rows of one report, or versions of one fact, sorted in a single window partition.
BLOCK_SIZE = 4_096


def _sequence_digests(rows: DataFrame) -> DataFrame:
    """Compute a 240-bit ``digest`` of each upload's cells that depends on row order but not on the row numbers.

    Each row is hashed with its rank, so the hashes can be combined in any order. Ranks are computed within blocks
    of row numbers and offset by the row count of preceding blocks, which distributes a large report across tasks.
    """
    rows_with_block = rows.withColumn("block", expr(f"row_no DIV {BLOCK_SIZE}"))
    offset = F.sum("count").over(
        Window.partitionBy("upload_id").orderBy("block")
    ) - col("count")
    offsets = (
        rows_with_block.groupBy("upload_id", "block")
        .count()
        .select("upload_id", "block", offset.alias("before"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy("upload_id", "block").orderBy("row_no")
    )
    digest_parts = ", ".join(
        f"bit_xor(bigint(conv(substr(hash, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    return (
        rows_with_block.selectExpr(
            "upload_id", "block", "row_no", "sha2(to_json(cells), 256) AS content"
        )
        .withColumn("in_block", rank_in_block)
        .join(offsets, ["upload_id", "block"])
        .selectExpr(
            "upload_id", "sha2(concat(content, string(before + in_block)), 256) AS hash"
        )
        .groupBy("upload_id")
        .agg(count("*").alias("row_count"), expr(f"array({digest_parts}) AS digest"))
    )


def _with_first_upload_id(uploads: DataFrame, keys: list[str]) -> DataFrame:
    """Return uploads that share ``keys`` with another upload, adding each group's ``first_upload_id``."""
    groups = uploads.groupBy(*keys).agg(
        min_by("upload_id", to_struct(ARRIVAL_ORDER)).alias("first_upload_id"),
        count("*").alias("size"),
    )
    return join_per_key(uploads, groups.filter("size > 1").drop("size"), keys)


def find_duplicate_uploads(reports: ReportBatch) -> DataFrame:
    """Return uploads that duplicate an earlier upload's banner, requested date and rows, with the first upload's ID.

    A cheap, order-independent checksum rules out most uploads; the remaining candidates are compared by SHA-256.
    """
    uploads = reports.uploads.select(*ARRIVAL_ORDER, "banner", "time_date")
    checksums = reports.rows.groupBy("upload_id").agg(
        expr("sum(CAST(xxhash64(cells) AS DECIMAL(19))) AS checksum")
    )
    matches = _with_first_upload_id(
        uploads.join(checksums, "upload_id"), ["banner", "time_date", "checksum"]
    )
    candidates = materialize(matches.select(*uploads.columns))
    candidate_ids = broadcast_if_small(candidates.select("upload_id"))
    digests = _sequence_digests(
        join_per_key(reports.rows, candidate_ids, ["upload_id"], "left_semi")
    )
    hashed_candidates = materialize(candidates.join(digests, "upload_id"))
    duplicates = _with_first_upload_id(
        hashed_candidates, ["banner", "time_date", "row_count", "digest"]
    )
    return duplicates.filter("upload_id != first_upload_id").select(
        "upload_id", "first_upload_id", "row_count"
    )


def find_restatements(reports: ReportBatch, aliases: Aliases) -> DataFrame:
    """Return facts in accepted reports whose measures differ from those previously reported for the same date."""
    summary = materialize(summarize_reports(reports.rows, aliases))
    receipts = materialize(
        build_import_receipts(reports, summary).select(
            *ARRIVAL_COLUMNS, "snapshot_date", "processed", "rows_read"
        )
    )
    ordered_receipts = measure(
        assign_ordered_keys(receipts, "turn", ARRIVAL_COLUMNS, above=0)
    )
    facts = filter_accepted_uploads(
        summary.filter(all_not_null(NATURAL_KEYS)), ordered_receipts, "turn"
    )
    fact_version = struct("upload_id", to_struct(MEASURES).alias("measures"))
    return (
        with_previous_value(
            facts,
            [*NATURAL_KEYS, "date"],
            ["turn"],
            expr(f"turn DIV {BLOCK_SIZE}"),
            fact_version,
        )
        .filter(to_struct(MEASURES) != col("previous.measures"))
        .selectExpr(
            "upload_id",
            "row_no",
            "date AS snapshot_date",
            "factory_name",
            "previous.upload_id AS previous_upload_id",
            *(f"int({name}) AS {name}" for name in MEASURES),
            *(f"int(previous.measures.{name}) AS old_{name}" for name in MEASURES),
        )
    )


def build_factory_attribute_history(
    reports: ReportBatch, aliases: Aliases
) -> DataFrame:
    """Build an SCD Type 2 history of reported factory attributes, with ``valid_from`` and ``valid_to`` dates.

    The latest row received for each snapshot date is used, so late-arriving reports are ordered by snapshot date.
    """
    upload_dates = (
        resolve_upload_dates(reports.uploads)
        .filter("snapshot_date IS NOT NULL")
        .select(*ARRIVAL_ORDER, "snapshot_date")
    )
    factory_rows = (
        conform_rows(reports.rows, aliases)
        .select(
            "upload_id",
            "row_no",
            upper("factory_name").alias("factory_name"),
            *FACTORY.attributes,
        )
        .filter("factory_name IS NOT NULL")
        .join(upload_dates, "upload_id")
    )
    latest = last_per_key(
        factory_rows, ["factory_name", "snapshot_date"], [*ARRIVAL_ORDER, "row_no"]
    )
    window = Window.partitionBy("factory_name").orderBy("snapshot_date")
    attributes = to_struct(FACTORY.attributes)
    changes = latest.withColumn(
        "same", attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("NOT same")
    return changes.select(
        "factory_name",
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
        *FACTORY.attributes,
    )


def compute_point_in_time_headcounts(
    reports: ReportBatch, aliases: Aliases
) -> DataFrame:
    """Compute fact counts and headcounts per snapshot date and country, as of the end of each day their data arrived.

    Totals are running sums of each fact's daily deltas. This avoids repeating a fact for days on which it is
    unchanged, and limits every window partition to one row per day.
    """
    summary = materialize(summarize_reports(reports.rows, aliases))
    versions = filter_accepted_uploads(
        summary.filter(all_not_null(NATURAL_KEYS)),
        measure(build_import_receipts(reports, summary)),
    )
    measure_exprs = (f"zeroifnull({name}) AS {name}" for name in MEASURES)
    versions = versions.selectExpr(
        *FACT_KEY, "to_date(received_at) AS known_on", *measure_exprs, *ARRIVAL_COLUMNS
    )
    fact_window = Window.partitionBy(*FACT_KEY).orderBy("known_on")
    deltas = last_per_key(
        versions, [*FACT_KEY, "known_on"], ARRIVAL_COLUMNS
    ).withColumns(
        {"is_new": lag("known_on").over(fact_window).isNull()}
        | {name: col(name) - lag(name, 1, 0).over(fact_window) for name in MEASURES}
    )
    daily_deltas = deltas.groupBy(
        col("date").alias("snapshot_date"), "country", "known_on"
    ).agg(
        count_if("is_new").alias("new_facts"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    cumulative_window = Window.partitionBy("snapshot_date", "country").orderBy(
        "known_on"
    )
    running_totals = (
        F.sum(name).over(cumulative_window).alias(name) for name in MEASURES
    )
    fact_count = F.sum("new_facts").over(cumulative_window).alias("facts")
    return daily_deltas.select(
        "snapshot_date", "country", "known_on", fact_count, "new_facts", *running_totals
    )


def trace_report_rows(reports: ReportBatch, aliases: Aliases) -> DataFrame:
    """Classify each row's ``outcome`` as ``no_upload``, ``refused``, ``incomplete``, ``superseded`` or ``current``.

    Superseded and current rows map to a fact. They also include the latest report for that fact, that report's
    first row for the fact, and its worker total for the fact.
    """
    required_columns = (
        *NATURAL_KEYS,
        *FACTORY.attributes,
        *COUNT_FIELDS,
        *PERCENT_FIELDS,
        "findings",
        "flagged",
    )
    validated = materialize(
        validate_rows(reports.rows, aliases).select(
            "upload_id", "row_no", *required_columns
        )
    )
    receipts = build_import_receipts(reports, summarize_validated_rows(validated))
    receipts = materialize(
        receipts.selectExpr(
            *ARRIVAL_COLUMNS, "snapshot_date AS date", "processed", "rows_read"
        )
    )
    drop_reason = when(isnull("processed"), "no_upload").when(
        ~col("processed"), "refused"
    )
    rows = materialize(
        join_salted(validated, receipts, ["upload_id"], "rows_read", ["row_no"], "left")
        .withColumn(
            "outcome", drop_reason.when(~all_not_null(NATURAL_KEYS), "incomplete")
        )
        .select(*ARRIVAL_COLUMNS, "row_no", "outcome", *FACT_KEY, "total_workers")
    )
    accepted_rows = rows.filter("outcome IS NULL")
    versions = accepted_rows.groupBy(*FACT_KEY, *ARRIVAL_COLUMNS).agg(
        expr("count(*) AS fed_by"),
        expr("min(row_no) AS first_row"),
        expr("sum(total_workers) AS workers"),
    )
    latest_expr = F.max(to_struct([*ARRIVAL_COLUMNS, "first_row", "workers"])).alias(
        "winner"
    )
    latest_versions = materialize(
        versions.groupBy(*FACT_KEY).agg(latest_expr, expr("sum(fed_by) AS fed_by"))
    )
    traced_rows = join_salted(
        accepted_rows, latest_versions, FACT_KEY, "fed_by", ["upload_id", "row_no"]
    )
    traced_rows = traced_rows.withColumn(
        "outcome", expr("if(upload_id = winner.upload_id, 'current', 'superseded')")
    )
    return union_all([rows.filter("outcome IS NOT NULL"), traced_rows]).selectExpr(
        "upload_id",
        "row_no",
        "outcome",
        "date AS snapshot_date",
        "total_workers",
        "winner.upload_id AS winning_upload_id",
        "winner.first_row AS winning_row_no",
        "winner.workers AS fact_workers",
    )
