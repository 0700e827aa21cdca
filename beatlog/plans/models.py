"""Learning jobs: train on the 2010s extract, score every row of the 2020s extract.

Both are Spark ML pipelines, so fitting and scoring are distributed: the
indexers make one pass over the training rows, the models aggregate their
statistics with tree aggregation, and scoring is a per-row projection with
no shuffle. Training rows from a coarse source are spread over all cores
first and kept cached while fitting, since the indexers and every optimiser
pass rescan them (a lost block is recomputed from the source scan).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlog.functions import age_band, loose_date, mo_tokens, solved_flag
from beatlog.sources import INCIDENT_TABLES, read_table, strip_column_names

# Report attributes used to predict whether a case gets solved (status and
# its text are never used).
CLEARANCE_INPUTS = ("crm_cd", "area", "premis_cd", "weapon_used_cd", "vict_sex", "vict_descent",
                    "part_1_2", "age_group", "delay_group", "hour")

# Report delay groups in days: (upper bound inclusive, label).
DELAY_GROUPS = ((0, "same day"), (3, "1-3 days"), (30, "4-30 days"), (365, "31-365 days"))


def _extract(spark: SparkSession, base: str, era: int) -> DataFrame:
    return strip_column_names(read_table(spark, base, INCIDENT_TABLES[era - 1]))


def _clearance_attributes(df: DataFrame) -> DataFrame:
    delay = F.datediff(loose_date(F.col("date_rptd")), loose_date(F.col("date_occ")))
    group = None
    for upper, label in DELAY_GROUPS:
        group = F.when(delay <= upper, F.lit(label)) if group is None else group.when(delay <= upper, F.lit(label))
    group = F.when(delay.isNull(), F.lit("unknown")).otherwise(group.otherwise(F.lit("over a year")))
    return df.select(
        "dr_no",
        solved_flag(F.col("status")).cast("double").alias("label"),
        *[F.col(c).cast("string").alias(c) for c in ("crm_cd", "area", "premis_cd", "weapon_used_cd",
                                                      "vict_sex", "vict_descent", "part_1_2")],
        age_band(F.col("vict_age")).alias("age_group"),
        group.alias("delay_group"),
        F.floor(F.col("time_occ") / 100).cast("string").alias("hour"))


def clearance_pipeline(inputs=CLEARANCE_INPUTS) -> Pipeline:
    """Index and one-hot encode the attributes, then fit a logistic regression.

    Each optimiser iteration is one pass over the training rows; the fit
    settles well within 25 iterations on these attributes.

    Unseen and NULL values get their own slot, so every scored row has a
    probability.
    """
    indexed = [f"{c}_i" for c in inputs]
    encoded = [f"{c}_v" for c in inputs]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(inputs), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=1e-4),
    ])


def clearance_classifier(spark: SparkSession, base: str) -> DataFrame:
    """``(dr_no, p_solved)`` for every 2020s row, from a model fitted on the 2010s rows.

    A row counts as solved unless its status is exactly IC or CC.
    """
    training = _clearance_attributes(_extract(spark, base, 1)).persist()
    try:
        model = clearance_pipeline().fit(training)
    finally:
        training.unpersist()
    scored = model.transform(_clearance_attributes(_extract(spark, base, 2)))
    return scored.select("dr_no", vector_to_array("probability")[1].alias("p_solved"))


def _offence_attributes(df: DataFrame) -> DataFrame:
    return (df.where(F.col("mocodes").isNotNull())
            .select("dr_no", F.col("crm_cd").cast("string").alias("offence"),
                    mo_tokens(F.col("mocodes")).alias("codes"),
                    F.col("premis_cd").cast("string").alias("premises"),
                    F.col("weapon_used_cd").cast("string").alias("weapon")))


def offence_pipeline(codes: int) -> Pipeline:
    """MO-code counts plus one-hot premises and weapon, fed to multinomial naive Bayes.

    ``codes`` is the number of different MO codes, all of which count. Naive
    Bayes fits in one aggregation over the training rows, whatever the number
    of offence codes.
    """
    return Pipeline(stages=[
        StringIndexer(inputCols=["premises", "weapon"], outputCols=["premises_i", "weapon_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["premises_i", "weapon_i"], outputCols=["premises_v", "weapon_v"],
                      handleInvalid="keep"),
        CountVectorizer(inputCol="codes", outputCol="codes_v", vocabSize=max(1, codes)),
        VectorAssembler(inputCols=["codes_v", "premises_v", "weapon_v"], outputCol="features"),
        StringIndexer(inputCol="offence", outputCol="label"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def offence_from_mo_codes(spark: SparkSession, base: str) -> DataFrame:
    """Predicted offence code for every 2020s row with MO codes, from a model fitted on the 2010s rows."""
    training = _offence_attributes(_extract(spark, base, 1)).persist()
    try:
        codes = training.select(F.explode("codes")).distinct().count()
        model = offence_pipeline(codes).fit(training)
    finally:
        training.unpersist()
    labels = model.stages[4].labels
    scored = model.transform(_offence_attributes(_extract(spark, base, 2)))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("dr_no", F.col("predicted").cast("int").alias("predicted_crm_cd"))
