"""Predict book genres from titles."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import words
from lendlake.operators.joins import with_match_flag
from lendlake.sources.database import Source, open_database
from lendlake.sources.scratch import materialize


def predict_book_genre(
    spark: SparkSession,
    source: Source,
    *,
    hold_out_every: int = 5,
    features: int = 2**17
) -> DataFrame:
    """Predict each book's genre from its title tokens with a naive Bayes classifier.

    A book's ``role`` is "unlabelled" if it has no genre, "test" if its id is a multiple of
    ``hold_out_every``, and "train" otherwise. The model is fitted on "train" rows only. Tokens are
    hashed into ``features`` buckets, so model size is independent of catalogue size.
    """
    db = open_database(spark, source)
    role = (
        F.when(~F.col("labelled"), "unlabelled")
        .when(F.col("book_id") % hold_out_every == 0, "test")
        .otherwise("train")
    )
    books = materialize(
        with_match_flag(
            db["books"], db["book_types"], "book_type_id", "labelled"
        ).select(
            "book_id",
            role.alias("role"),
            "book_type_id",
            words(F.col("title")).alias("words"),
        )
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=features, binary=True
    )
    books = hasher.transform(books)
    train_df = books.filter(F.col("role") == "train")

    genre_ids = sorted(
        row[0] for row in train_df.select("book_type_id").distinct().collect()
    )
    predicted_genre = F.lit(None).cast("long")
    confidence = F.lit(None).cast("double")
    if genre_ids:
        genre_array = F.lit(genre_ids).cast("array<bigint>")
        label = F.array_position(genre_array, F.col("book_type_id")) - 1
        books = (
            NaiveBayes(smoothing=0.3)
            .fit(train_df.withColumn("label", label))
            .transform(books)
        )
        predicted_genre = F.get(genre_array, F.col("prediction").cast("int"))
        confidence = F.array_max(vector_to_array("probability"))
    return books.select(
        "book_id",
        "role",
        predicted_genre.alias("predicted_type_id"),
        confidence.alias("confidence"),
    )
