"""Entity resolution for factories and locations that normalization rules alone do not match.

Candidate pairs are generated by similarity alone, and every candidate is scored. A pair qualifies if its texts are one
edit apart, or if it shares a blocking key and enough tokens. More selective keys use lower similarity thresholds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.spelling import CURRENT_RULES
from musterbook.learning.linkage import (
    exact_match_level_sql,
    build_linkage_records,
    similarity_level_sql,
    assign_record_ids,
    propose_merges,
    text_similarity_sql,
)
from musterbook.model import FACTORY, LOCATION
from musterbook.operators.frames import join_per_key, union_all
from musterbook.operators.merge import canonical_id_map
from musterbook.operators.similarity import (
    find_single_edit_pairs,
    sort_tokens_by_frequency,
    find_similar_sets,
)
from musterbook.runtime import materialize

# Common address abbreviations.
ABBREVIATIONS = {
    "ave": "avenue",
    "bldg": "building",
    "blvd": "boulevard",
    "dr": "drive",
    "hwy": "highway",
    "ind": "industrial",
    "ln": "lane",
    "pk": "park",
    "rd": "road",
    "st": "street",
}

SIZE_LEVEL = similarity_level_sql(
    "exp(-abs(a.log_workers - b.log_workers))", (0.4, 0.7, 0.9)
)
OVERLAP_LEVEL = similarity_level_sql("overlap", (0.01, 0.5, 1.0))


def _extract_words(text_column: str) -> Column:
    return regexp_extract_all(text_column, lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)


def _sort_words_by_frequency(records: DataFrame) -> DataFrame:
    """Sort each record's ``words`` by ascending frequency."""
    records = materialize(records)
    ranked = records.drop("words").join(
        sort_tokens_by_frequency(records.filter("is_whole")), "id", "left"
    )
    return ranked.withColumn("words", coalesce("words", array()))


def _generate_candidate_pairs(
    records: DataFrame,
    associations: DataFrame,
    text_exprs: list[str],
    blocking_rules: dict[str, float],
    association_rules: dict[str, float],
) -> DataFrame:
    """Return record pairs that are one edit apart on any of ``text_exprs`` or have similar tokens within a block.

    ``blocking_rules`` maps each SQL blocking key to the minimum Jaccard similarity required within its blocks.
    ``association_rules`` does the same, but its keys may also reference the ``tie`` column.
    """
    canonical_records = records.filter("is_whole")
    names = canonical_records.selectExpr(
        "id", f"explode(array({', '.join(text_exprs)})) AS name"
    )
    names = names.withColumn("hash", xxhash64("name"))
    single_edit_pairs = (
        find_single_edit_pairs(names.selectExpr("hash AS id", "name").distinct())
        .join(names.selectExpr("hash AS left_id", "id AS one"), "left_id")
        .join(names.selectExpr("hash AS right_id", "id AS other"), "right_id")
        .selectExpr("least(one, other) AS left_id", "greatest(one, other) AS right_id")
    )

    def assign_blocks(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
        stack_args = ", ".join(
            f"xxhash64('{key}', {key}), {threshold}D"
            for key, threshold in thresholds.items()
        )
        return df.selectExpr(
            "id",
            "words",
            f"stack({len(thresholds)}, {stack_args}) AS (scope, threshold)",
        )

    token_sets = materialize(
        union_all(
            [
                assign_blocks(canonical_records, blocking_rules),
                assign_blocks(
                    canonical_records.join(associations, "id"), association_rules
                ),
            ]
        )
    )
    return union_all([single_edit_pairs, find_similar_sets(token_sets)])


def match_factories(
    facts: DataFrame,
    dim_factory: DataFrame,
    dim_location: DataFrame,
    min_probability: float = 0.9,
) -> DataFrame:
    """Find duplicate factories with different names by comparing name, attributes, sites and headcount."""
    site_key = xxhash64(*CURRENT_RULES.spell_all("address", "city", "country").values())
    sites = dim_location.select("location_id", site_key.alias("site"))
    members = assign_record_ids(
        dim_factory, "factory_id", FACTORY.key, CURRENT_RULES.spell("factory_name")
    )
    members = members.withColumns(CURRENT_RULES.spell_all(*FACTORY.attributes))
    member_facts = facts.join(sites, "location_id").selectExpr(
        "factory_id AS member_id", "site AS tie", "total_workers"
    )
    records, associations = build_linkage_records(
        members, member_facts, FACTORY.attributes
    )
    records = materialize(
        _sort_words_by_frequency(
            records.withColumn("words", _extract_words("spelling"))
        )
    )
    candidates = _generate_candidate_pairs(
        records,
        associations,
        ["spelling"],
        {"words": 1.0, "supplier_group": 0.6},
        {"tie": 0.5},
    )
    token_overlap = "size(array_intersect(a.words, b.words)) / greatest(size(a.words), size(b.words), 1)"
    name_level = similarity_level_sql(
        f"greatest({text_similarity_sql('spelling')}, {token_overlap})", (0.6, 0.8, 0.9)
    )
    other_features = {
        f"same_{attribute}": exact_match_level_sql(attribute)
        for attribute in FACTORY.attributes
    }
    other_features |= {"sites": OVERLAP_LEVEL, "headcount": SIZE_LEVEL}
    merges = propose_merges(
        members,
        records,
        associations,
        candidates,
        {"name": name_level},
        other_features,
        min_probability,
    )
    return merges.selectExpr(
        "member.id AS factory_id",
        "member.spelling AS factory_name",
        "survivor.id AS survivor_id",
        "survivor.spelling AS survivor_name",
        "match_probability",
    )


def match_locations(
    facts: DataFrame, dim_location: DataFrame, min_probability: float = 0.9
) -> DataFrame:
    """Find duplicate locations whose address wording or postal code differs.

    Addresses are compared as sorted tokens with abbreviations expanded. Numbers are compared separately, since
    neighbouring addresses differ by one digit. The rarest word is used as the street name, which is robust to extra
    remarks and unknown abbreviations. The factories and headcounts reported at each location are also compared.
    """
    normalized_key = struct(
        *(
            column.alias(name)
            for name, column in CURRENT_RULES.spell_all(*LOCATION.key).items()
        )
    )
    members = assign_record_ids(
        dim_location, "location_id", LOCATION.key, normalized_key
    )
    member_facts = facts.selectExpr(
        "location_id AS member_id", "factory_id AS tie", "total_workers"
    )
    records, associations = build_linkage_records(members, member_facts)
    expansions = ", ".join(
        f"'{abbreviation}', '{expansion}'"
        for abbreviation, expansion in ABBREVIATIONS.items()
    )
    records = _sort_words_by_frequency(
        records.withColumn(
            "words", when(col("is_whole"), _extract_words("spelling.address"))
        )
        .withColumn(
            "words",
            expr(f"transform(words, word -> nvl(map({expansions})[word], word))"),
        )
        .selectExpr(
            "*",
            "array_join(sort_array(words), ' ') AS wording",
            "array_join(filter(sort_array(words), word -> word < ':'), ' ') AS numbers",
            "concat_ws(', ', spelling.city, spelling.country) AS town",
            "upper(translate(spelling.postal_code, ' -', '')) AS postal",
        )
    )
    records = materialize(
        records.withColumn("street", expr("get(filter(words, word -> word >= ':'), 0)"))
    )
    blocking_rules = {"town": 0.6, "postal, numbers": 0.5, "town, numbers, street": 0.2}
    text_exprs = [
        "concat_ws(' ', wording, town)",
        "concat_ws(' | ', street, numbers, town)",
    ]
    candidates = _generate_candidate_pairs(
        records,
        associations,
        text_exprs,
        blocking_rules,
        {"tie, town": 0.5, "tie, town, numbers": 0.25},
    )
    postal_substring_match = (
        "contains(a.postal, b.postal) OR contains(b.postal, a.postal)"
    )
    street_similarity = f"if(a.numbers = b.numbers, {text_similarity_sql('street')}, 0)"
    text_features = {
        "address": similarity_level_sql(
            f"greatest({text_similarity_sql('wording')}, {street_similarity})",
            (0.6, 0.85, 0.97),
        ),
        "house_numbers": exact_match_level_sql("numbers"),
        "postal_code": f"CASE WHEN {postal_substring_match} THEN 3 ELSE int({text_similarity_sql('postal')} >= 0.6) END",
    }
    other_features = {"factories": OVERLAP_LEVEL, "headcount": SIZE_LEVEL}
    merges = propose_merges(
        members,
        records,
        associations,
        candidates,
        text_features,
        other_features,
        min_probability,
    )
    return merges.selectExpr(
        "member.id AS location_id",
        *(f"member.spelling.{field}" for field in ("address", "city", "postal_code")),
        "survivor.id AS survivor_id",
        *(
            f"survivor.spelling.{field} AS survivor_{field}"
            for field in ("address", "city", "postal_code")
        ),
        "match_probability",
    )


def resolve_manual_locations(
    facts: DataFrame, dim_location: DataFrame, manual_locations: DataFrame
) -> DataFrame:
    """Resolve each manually entered location to a ``site_id``, preferring a stored match, then the lowest manual id.

    ``facts`` covers both stored and manual locations. ``match_probability`` is null if normalization alone decides.
    """
    all_locations = union_all(
        [
            dim_location.selectExpr("*", "false AS is_typed"),
            manual_locations.selectExpr("*", "true AS is_typed"),
        ]
    )
    merges = match_locations(facts, all_locations).select(
        "location_id", "survivor_id", "match_probability"
    )
    resolved = materialize(
        all_locations.join(
            canonical_id_map(all_locations, LOCATION), expr("location_id = member_id")
        )
        .join(merges, "location_id", "left")
        .withColumn("entity", coalesce("survivor_id", "canonical_id"))
    )
    sites = resolved.groupBy("entity").agg(
        expr("min(struct(is_typed, location_id, address)) AS site")
    )
    return join_per_key(resolved.filter("is_typed"), sites, ["entity"]).selectExpr(
        "location_id",
        "address",
        "site.location_id AS site_id",
        "site.address AS site_address",
        "NOT site.is_typed AS is_stored",
        "match_probability",
    )
