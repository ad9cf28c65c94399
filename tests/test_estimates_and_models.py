"""Validate approximate queries and models against exact aggregates, held-out labels and injected duplicates."""

from bisect import bisect_left, bisect_right
from random import Random

import numpy as np

from musterbook.learning.columns import classify_columns
from musterbook.learning.entities import (
    match_factories,
    match_locations,
    resolve_manual_locations,
)
from musterbook.learning.line_workers import impute_line_workers
from musterbook.learning.segments import SHARE_COLUMNS, segment_factories
from musterbook.model import FACTORY, FACT_TABLE, LOCATION
from musterbook.queries import models, models_sql, reporting, reporting_sql
from tests.support import assert_same_rows, frame, run_sql


def test_member_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, reporting_sql.EXACT_MEMBER_COUNTS)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in reporting.approx_member_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (fact_count, *counts) in exact.items():
        assert estimated[group][0] == fact_count
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated[group][1:], counts)
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_sql(data_dir, reporting_sql.SORTED_HEADCOUNTS)[1]
    }
    estimated = {
        row[:2]: row[2:]
        for row in reporting.approx_headcount_quantiles(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (fact_count, *quantiles) in estimated.items():
        assert fact_count == len(exact[group]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(exact[group], value) + 1,
                bisect_right(exact[group], value) + 1,
            )
            assert any(
                abs(rank - probability * fact_count) <= 0.01 * fact_count + 1
                for rank in ranks
            )


def test_imputation_outperforms_global_ratio_baseline_on_test_split(spark, sample_dir):
    facts = models.impute_line_workers(spark, sample_dir).toPandas()
    train = facts[facts.split == "train"]
    test = facts[facts.split == "test"]
    baseline = test.total_workers * train.line_workers.sum() / train.total_workers.sum()
    mae = (test.predicted_line_workers - test.line_workers).abs().mean()
    assert (
        len(test) >= 1000 and mae <= 0.9 * (baseline - test.line_workers).abs().mean()
    )


def test_every_fact_with_workers_has_prediction_in_valid_range(spark, data_dir):
    facts = models.impute_line_workers(spark, data_dir).toPandas()
    facts_with_workers = run_sql(
        data_dir, f"SELECT fact_id FROM {FACT_TABLE} WHERE total_workers > 0"
    )[1]
    assert sorted(facts.fact_id) == sorted(row[0] for row in facts_with_workers)
    assert facts.predicted_line_workers.between(0, facts.total_workers).all()


def test_imputation_does_not_leak_test_labels(spark):
    def predict(test_label: int) -> list[float]:
        facts = frame(
            spark,
            FACT_TABLE,
            [
                (1, 1, 1, 1, 1, 100, 80),
                (5, 2, 1, 1, 1, 100, test_label),
                (6, 1, 1, None, 1, 10),
            ],
        )
        imputed = impute_line_workers(facts, frame(spark, FACTORY.table, []))
        return [
            round(row.predicted_line_workers, 6) for row in sorted(imputed.collect())
        ]

    assert predict(0) == predict(100) == [80, 80, 8]


def test_column_classifier_accuracy_on_test_split(spark, sample_dir):
    columns = models.classify_report_columns(spark, sample_dir).toPandas()
    test = columns[columns.split == "test"]
    assert len(test) >= 100 and (test.predicted_field == test.field_name).mean() >= 0.9


def test_every_populated_column_gets_label_seen_in_training(spark, data_dir):
    columns = models.classify_report_columns(spark, data_dir).collect()
    assert sorted(row[:3] for row in columns) == sorted(
        run_sql(data_dir, models_sql.FILLED_COLUMNS)[1]
    )
    assert {row.predicted_field for row in columns} <= {
        row.field_name for row in columns if row.split == "train"
    }


def test_columns_are_classified_by_values_only(spark):
    header_aliases = frame(
        spark, "header_aliases", [(1, "city", "City"), (2, "total_workers", "Total")]
    )
    train = [("City", "Porton"), ("Total", "120")]
    swapped = [("City", "118"), ("Total", "Porton"), ("?", "山")]

    def predict(*rows) -> dict:
        classified = classify_columns(
            frame(spark, "report_rows", rows), header_aliases
        ).where("upload_id = 5")
        return {row.header: row.predicted_field for row in classified.collect()}

    assert predict((1, 3, train), (5, 3, swapped)) == {
        "City": "total_workers",
        "Total": "city",
        "?": "city",
    }
    assert predict((5, 3, swapped)) == {"City": None, "Total": None, "?": None}


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    factories = models.segment_factories(spark, sample_dir).toPandas()
    points = factories[list(SHARE_COLUMNS)].to_numpy()
    centroids = factories.groupby("segment")[list(SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), factories.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_shares_are_exact(spark, data_dir):
    shares = models.segment_factories(spark, data_dir).drop("segment")
    assert_same_rows(shares, run_sql(data_dir, models_sql.WORKFORCE_SHARES)[1])


def test_segmentation_handles_single_factory(spark):
    dimensions = {FACTORY: frame(spark, FACTORY.table, [(1, "a")])}
    facts = frame(spark, FACT_TABLE, [(1, 1, 1, 1, 1, 10, 5, 20, -1)])
    assert segment_factories(facts, dimensions).collect() == [("A", 0.5, 1.0, 0.0, 0)]


def generate_word(rng: Random) -> str:
    return "".join(rng.choice("bdfklmnprstvz") + rng.choice("aeiou") for _ in range(4))


def make_facts_df(spark, fact_specs: list[tuple[int, int, int]]):
    """Build one fact per (location_id, factory_id, headcount) tuple, plus one with null foreign keys."""
    rows = [
        (id_, 1, location_id, factory_id, 1, workers)
        for id_, (location_id, factory_id, workers) in enumerate(fact_specs)
    ]
    return frame(spark, FACT_TABLE, [*rows, (-1,)])


def assert_precision_and_recall(matches, expected_matches: dict[int, int]) -> None:
    predicted_pairs = {(row[0], row.survivor_id) for row in matches.collect()}
    true_positives = len(predicted_pairs & expected_matches.items())
    assert true_positives >= 0.9 * len(
        expected_matches
    ) and true_positives >= 0.95 * len(predicted_pairs)


def test_matches_factory_name_variants_but_not_colocated_factories(spark):
    rng = Random(3)
    factories = [(9_000, ""), (9_001, "-")]
    fact_specs = []
    expected_matches = {}
    name_variants = [
        "{0} {1} Mills Limited",
        "{0}-{1} Mils Ltd",
        "Mills {1} {0} Ltd.",
        "{0} {1} Mills Co., Ltd.",
    ]
    for id_ in range(150):
        words, location_id, workers = (
            (generate_word(rng), generate_word(rng)),
            id_ // 3,
            rng.randrange(20, 3000),
        )
        attributes = (
            rng.choice("AB"),
            f"group {rng.randrange(25)}",
            rng.choice("XYZ"),
            None,
        )
        names = {id_: "{0} {1} Mills Ltd."}
        if id_ % 4 == 0:
            names[1_000 + id_] = "{0} {1} MILLS LTD. "
        if id_ % 5 == 0:
            names[2_000 + id_], expected_matches[2_000 + id_] = (
                rng.choice(name_variants),
                id_,
            )
        factories += [
            (factory_id, name.format(*words), *attributes)
            for factory_id, name in names.items()
        ]
        fact_specs += [
            (location_id, factory_id, round(workers * rng.uniform(0.95, 1.05)))
            for factory_id in names
        ]
    locations = frame(
        spark,
        LOCATION.table,
        [(id_, f"{id_} mill road", "P", "s", "1", "C", "R") for id_ in range(50)],
    )
    assert_precision_and_recall(
        match_factories(
            make_facts_df(spark, fact_specs),
            frame(spark, FACTORY.table, factories),
            locations,
        ),
        expected_matches,
    )


def test_matches_address_variants_but_not_adjacent_addresses(spark):
    rng = Random(4)
    locations = [(9_000, *[""] * 6)]
    fact_specs = []
    expected_matches = {}
    address_variants = [
        ("{0} {1} rd.", "{2}"),
        ("{1} road, {0}", "{2}"),
        ("{0} {1} road", "{2}-01"),
        ("no. {0} {1} road", "{2}"),
    ]
    for id_ in range(150):
        parts = (rng.randrange(1, 400), generate_word(rng), 10_000 + id_ % 20)
        workers = rng.randrange(20, 3000)
        templates = {id_: ("{0} {1} road", "{2}")}
        if id_ % 4 == 0:
            templates[1_000 + id_] = ("{0} {1} ROAD ", "{2}")
        if id_ % 5 == 0:
            templates[2_000 + id_], expected_matches[2_000 + id_] = (
                rng.choice(address_variants),
                id_,
            )
        fact_specs += [
            (location_id, id_, round(workers * rng.uniform(0.95, 1.05)))
            for location_id in templates
        ]
        if id_ % 3 == 0:
            templates[3_000 + id_] = (f"{parts[0] + 1} {{1}} road", "{2}")
            fact_specs.append(
                (3_000 + id_, rng.choice([id_, 500 + id_]), rng.randrange(20, 3000))
            )
        for location_id, (address, postal_code) in templates.items():
            locations.append(
                (
                    location_id,
                    address.format(*parts),
                    f"TOWN {id_ % 5}",
                    "s",
                    postal_code.format(*parts),
                    "C",
                    "R",
                )
            )
    assert_precision_and_recall(
        match_locations(
            make_facts_df(spark, fact_specs), frame(spark, LOCATION.table, locations)
        ),
        expected_matches,
    )


def test_matches_typos_among_similar_addresses_regardless_of_id_order(spark):
    rng, locations, fact_specs = Random(5), [], []
    for id_ in range(60):
        number, street, workers = (
            rng.randrange(1, 400),
            generate_word(rng),
            rng.randrange(20, 3000),
        )
        addresses = {
            id_: f"{number} {generate_word(rng)} road",
            100 + id_: f"{number} {street} road",
        }
        addresses |= {
            200 + id_: f"{number} {street[:3]}x{street[4:]} road",
            300 + id_: f"{number} {street} ROAD",
        }
        locations += [
            (location_id, address, "TOWN", "s", "1000", "C", "R")
            for location_id, address in addresses.items()
        ]
        fact_specs += [
            (
                location_id,
                id_,
                workers if location_id >= 100 else rng.randrange(20, 3000),
            )
            for location_id in addresses
        ]

    def collect_matched_pairs(sign: int) -> set[frozenset]:
        facts = make_facts_df(
            spark, [(sign * location_id, *rest) for location_id, *rest in fact_specs]
        )
        matches = match_locations(
            facts,
            frame(
                spark, LOCATION.table, [(sign * id_, *rest) for id_, *rest in locations]
            ),
        )
        return {
            frozenset([row.address, row.survivor_address]) for row in matches.collect()
        }

    address_by_id = {id_: text for id_, text, *_ in locations}
    assert (
        collect_matched_pairs(1)
        == collect_matched_pairs(-1)
        == {
            frozenset([address_by_id[100 + id_], address_by_id[200 + id_]])
            for id_ in range(60)
        }
    )


def test_manual_location_resolution_prefers_stored_locations(spark):
    def make_locations_df(addresses: dict[int, str]):
        rows = [
            (id_, address, "TOWN", "s", "1000", "C", "R")
            for id_, address in addresses.items()
        ]
        return frame(spark, LOCATION.table, rows)

    manual_locations = make_locations_df(
        {
            1: "Mill Rd. 12",
            2: "12 MILL ROAD",
            3: "7 dock lane",
            4: "Dock Ln, 7",
            5: "90 other avenue",
        }
    )
    facts = make_facts_df(spark, [(50, 1, 100), (1, 1, 101), (3, 2, 900), (4, 2, 905)])
    resolved = resolve_manual_locations(
        facts, make_locations_df({50: "12 mill road"}), manual_locations
    ).select("location_id", "site_id", "is_stored")
    assert_same_rows(
        resolved,
        [(1, 50, True), (2, 50, True), (3, 3, False), (4, 3, False), (5, 5, False)],
    )
