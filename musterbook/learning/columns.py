"""Classification of report columns by their values, used to suggest aliases for unknown headers.

Each column is represented by the set of features extracted from its cells and classified with naive Bayes.
Features are hashed into a fixed number of buckets, which bounds the size of both the feature set and the model.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat, expr, get, isnotnull, lit

from musterbook.functions.text import has_text
from musterbook.operators.aliases import label_headers
from musterbook.runtime import materialize

BUCKETS = 2**15
SPLIT_SQL = "CASE WHEN field_name IS NULL THEN 'unlabeled' WHEN upload_id % 5 = 0 THEN 'test' ELSE 'train' END"

NUMBERS_SQL = """transform(cells.value, value -> CASE WHEN value < ':' AND value RLIKE '^[0-9][0-9,]*[.]?[0-9]*%?$'
    THEN try_cast(replace(replace(value, ','), '%') AS DOUBLE) END)"""

# Numeric features are magnitude, format, and whether the row has a moderately larger or smaller value,
# which distinguishes a total from its components. Text features are the last word, suffix and length.
NUMERIC_FEATURE_EXPRS = (
    "floor(4 * log1p(number))",
    "length(text), contains(text, '.'), contains(text, '%'), contains(text, ',')",
    "contains(text, '.'), number > 100, has_larger, has_smaller",
)
TEXT_FEATURE_EXPRS = (
    "substring_index(text, ' ', -1)",
    "right(text, 3)",
    "text < ':', length(text) DIV 4, length(text) - length(replace(text, ' '))",
)
NEIGHBOURS_SQL = """transform(numbers, number -> if(number IS NULL, NULL, named_struct(
    'number', number,
    'has_larger', exists(whole_numbers, other -> other > number AND other < 2.5D * number),
    'has_smaller', exists(whole_numbers, other -> other < number AND 2.5D * other > number))))"""


def _extract_column_features(rows: DataFrame) -> DataFrame:
    """Extract hashed features (``traits``) from non-blank cells for each ``upload_id`` and ``header``."""
    cells = (
        rows.selectExpr("upload_id", "cells", f"{NUMBERS_SQL} AS numbers")
        .withColumn(
            "whole_numbers", expr("filter(numbers, number -> number = rint(number))")
        )
        .selectExpr("upload_id", "cells", f"{NEIGHBOURS_SQL} AS numeric")
        .selectExpr("upload_id", "numeric", "posexplode(cells) AS (place, cell)")
        .filter(isnotnull("cell.header") & has_text(col("cell.value")))
        .selectExpr(
            "upload_id",
            "cell.header",
            "lower(trim(cell.value)) AS text",
            "numeric[place] AS numeric",
        )
        .select("upload_id", "header", "text", "numeric.*")
    )
    bucket_exprs = [
        f"pmod(if(number IS NULL, hash('text', {i}, {text_expr}), hash('number', {i}, {numeric_expr})), {BUCKETS})"
        for i, (text_expr, numeric_expr) in enumerate(
            zip(TEXT_FEATURE_EXPRS, NUMERIC_FEATURE_EXPRS)
        )
    ]
    features = concat(*(collect_set(expr(bucket_expr)) for bucket_expr in bucket_exprs))
    return cells.groupBy("upload_id", "header").agg(features.alias("traits"))


def classify_columns(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Predict the field of each non-blank column without using its header or position as features.

    The ``aliases`` table provides labels for known headers. The model is fit on the ``train`` split only; the
    ``test`` split measures accuracy, and predictions for ``unlabeled`` columns are the suggested aliases.
    """
    df = materialize(
        label_headers(_extract_column_features(rows), aliases).withColumn(
            "split", expr(SPLIT_SQL)
        )
    )
    output_cols = ("upload_id", "header", "field_name", "split")
    if df.filter("split = 'train'").isEmpty():
        return df.selectExpr(*output_cols, "string(NULL) AS predicted_field")
    features_df = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=BUCKETS, binary=True
    ).transform(df)
    stages = [
        StringIndexer(inputCol="field_name", outputCol="label"),
        NaiveBayes(smoothing=0.01),
    ]
    label_indexer, classifier = (
        Pipeline(stages=stages).fit(features_df.filter("split = 'train'")).stages
    )
    predicted_field = get(
        lit(list(label_indexer.labels)), col("prediction").cast("int")
    )
    return classifier.transform(features_df).select(
        *output_cols, predicted_field.alias("predicted_field")
    )
