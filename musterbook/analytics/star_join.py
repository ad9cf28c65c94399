"""Fact-to-dimension join shared by the reports."""

from pyspark.sql import DataFrame

from musterbook.functions.spelling import CURRENT_RULES
from musterbook.model import TIME
from musterbook.operators.dimensions import Members, join_dimensions


def join_dimension_labels(
    facts: DataFrame, members: Members, *labels: str
) -> DataFrame:
    """Inner join facts to the dimensions that contain ``labels``, adding those columns in canonical form.

    This lets reports group spelling variants of a country or factory together, even if the warehouse has
    not been canonicalized. Text is normalized in the dimensions rather than once per fact row.
    """
    required_dims = {}
    for dimension, dim_df in members.items():
        if columns := [
            label
            for label in labels
            if label in (*dimension.key, *dimension.attributes)
        ]:
            df = dim_df.select(dimension.id, *columns)
            required_dims[dimension] = (
                df
                if dimension == TIME
                else df.withColumns(CURRENT_RULES.spell_all(*columns))
            )
    return join_dimensions(facts, required_dims, "inner")
