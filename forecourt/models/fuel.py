"""Predict an ad's fuel family from its title, using engine names such as TDI or TFSI."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, split

from forecourt import rules
from forecourt.functions.keys import brand_key, fuel_family, fuel_key
from forecourt.functions.sql import sql_literals
from forecourt.functions.text import is_blank
from forecourt.operators.duplicates import get_latest_per_key

FAMILIES = tuple(key for key in rules.FUEL_SYNONYMS if key not in rules.FUEL_FAMILIES)


def get_latest_ads(raw_df: DataFrame) -> DataFrame:
    """Return each ad's latest record: ``record_id``, title and ``stated_family`` (null for unknown fuels)."""
    ad_records = raw_df.filter(~is_blank("url_annonce")).select(
        "url_annonce", "record_id", "nom_complet", "carburant"
    )
    return (
        get_latest_per_key(ad_records, ["url_annonce"], ["record_id"])
        .withColumn("fuel_key", fuel_key("carburant"))
        .withColumn("family", fuel_family(col("fuel_key")))
        .selectExpr(
            "record_id",
            "nom_complet",
            f"if(family IN ({sql_literals(FAMILIES)}), family, NULL) AS stated_family",
        )
    )


def predict_fuel(train_df: DataFrame, ads: DataFrame) -> DataFrame:
    """Add ``predicted_family`` to ``ads`` using naive Bayes on title words; null if no training row is labelled."""
    train_df = train_df.filter("stated_family IS NOT NULL")
    families = sorted(
        row[0] for row in train_df.select("stated_family").distinct().collect()
    )
    if not families:
        return ads.selectExpr("*", "string(NULL) AS predicted_family")

    families_sql = f"array({sql_literals(families)})"
    words = array_distinct(split(brand_key("nom_complet"), " "))
    label = expr(f"double(array_position({families_sql}, stated_family) - 1) AS label")
    labelled_df = train_df.select(words.alias("words"), label)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15),
        NaiveBayes(smoothing=0.1),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(ads.withColumn("words", words))
    )
    return predictions.selectExpr(
        *ads.columns, f"{families_sql}[int(prediction)] AS predicted_family"
    )


def evaluate_fuel_predictions(predictions: DataFrame) -> DataFrame:
    """Return the ad count and prediction accuracy for each stated fuel family."""
    by_family = predictions.filter("stated_family IS NOT NULL").groupBy("stated_family")
    return by_family.agg(
        expr("count(*) AS n"),
        expr("avg(int(predicted_family = stated_family)) AS accuracy"),
    )
