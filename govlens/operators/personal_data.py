"""Finding personal data that is unflagged, or flagged wrongly, from what records say
about themselves."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.sources.files import passing_folder
from govlens.sources.store import shared_root

#: The fields that the classifier reads.
TEXT_FIELDS = ("column_name", "column_desc", "term_name", "term_description")


def _terms() -> Column:
    """What a record is described by: the words of each field and the whole column name,
    with and without regard to letter case. ``customerEmail`` has two words."""

    def marked(field: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit(f"{field} "), v))

    parts = [F.array(F.lit("any"))]
    for field in TEXT_FIELDS:
        text = F.coalesce(F.col(field), F.lit(""))
        apart = F.lower(F.regexp_replace(text, r"(\p{Ll})(\p{Lu})", "$1 $2"))
        parts.append(marked(field, F.filter(F.split(apart, r"[^\p{L}\p{N}]+"), lambda word: word != "")))
    name = F.coalesce(F.col("column_name"), F.lit(""))
    parts += [marked("named", F.array(name)), marked("named alike", F.array(F.lower(name)))]
    return F.concat(*parts)


def _without_summary(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The model as it is read back from a file. A model just fitted also holds the
    summary of its training and with that the session, which tasks cannot be sent
    once the session has observed the metrics of a query."""
    with passing_folder(spark, shared_root(spark)) as folder:
        model.save(f"{folder}/model")
        return LogisticRegressionModel.load(f"{folder}/model")


def likely_pii(silver: DataFrame, seen: int = 5, most_terms: int = 1 << 20, ridge: float = 0.1) -> DataFrame:
    """The probability that each record holds personal data, learned from all
    records whose flag is known.

    A logistic regression weighs the terms that at least ``seen`` of these records
    have. A name that only one record bears thus has no say: that record is judged by
    its descriptions, so a wrong flag does not confirm itself. ``most_terms`` bounds
    the model; beyond it the rarest terms are left out. ``ridge`` keeps weights small:
    the higher, the more records it takes to be sure. Without any known flag there is
    no output.
    """
    terms = silver.withColumn("_terms", _terms())
    known = terms.where(F.col("pii_flag").isNotNull()).select("_terms", F.col("pii_flag").cast("double").alias("_flag")).persist()
    try:
        count = known.count()
        if not count:
            return silver.where(F.lit(False)).select("table_id", "column_id", "pii_flag", F.lit(0.0).alias("pii_probability"))
        vocabulary = CountVectorizer(
            inputCol="_terms", outputCol="_vector", minDF=min(seen, count), vocabSize=most_terms, binary=True
        ).fit(known)
        model = LogisticRegression(
            featuresCol="_vector", labelCol="_flag", probabilityCol="_chances", regParam=ridge / count, standardization=False
        ).fit(vocabulary.transform(known))
    finally:
        known.unpersist()
    return _without_summary(model, silver.sparkSession).transform(vocabulary.transform(terms)).select(
        "table_id", "column_id", "pii_flag", vector_to_array("_chances")[1].alias("pii_probability")
    )
