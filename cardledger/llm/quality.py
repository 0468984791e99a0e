"""Text quality: a factorisation machine over hashed words, structure statistics and metadata.

The machine scores a feature vector x as  w0 + <w, x> + sum over i<j of <v_i, v_j> x_i x_j.  The pairwise sum is
evaluated in linear time as half of (sum of squares subtracted from the square of sums), factor by factor, so a
document costs as much as it has features. Word features are weighted to unit length, so long and short texts weigh
alike; each statistic falls into one of a few bins, and its bin interacts with every word.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

WORD_FEATURES = 1 << 12
BIN_FEATURES = 1 << 9
# The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCUMENTS = 8_000
KEEP_FROM = 0.7


def _bin(name: str, value: Column, bins: int) -> Column:
    top = F.least(F.greatest(F.floor(value * bins), F.lit(0)), F.lit(bins))
    return F.concat(F.lit(name + "="), F.coalesce(top, F.lit(-1)).cast("string"))


def _share(text: Column, but: str) -> Column:
    """Share of the text's characters left after deleting what matches `but`."""
    return F.length(F.regexp_replace(text, but, "")) / F.greatest(F.length(text), F.lit(1))


def with_features(docs: DataFrame, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Columns `row` (the packed document) and `features`. `metadata` names numeric columns; missing ones are skipped."""
    extra = [F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata) if c in docs.columns]
    t, words, lines = F.col("t"), F.col("words"), F.col("lines")
    split = docs.select(packed(docs).alias("row"), body().alias("t"), *extra).withColumns(
        {"words": F.split(F.lower(t), r"\s+"), "lines": F.split(t, "\n")}
    )
    bins = F.array(
        _bin("upper", _share(t, r"[^\p{Lu}]+"), 20),
        _bin("symbol", _share(t, r"[\p{L}\p{N}\s]+"), 40),
        _bin("digit", _share(t, r"[^\p{N}]+"), 20),
        _bin("distinct words", F.size(F.array_distinct(words)) / F.size(words), 10),
        _bin("distinct lines", F.size(F.array_distinct(lines)) / F.size(lines), 10),
        _bin("word length", F.length(t) / F.size(words) / 20, 20),
        _bin("length", F.log10(F.length(t) + F.lit(1)) / 6, 12),
        *[_bin(f"metadata {i}", F.log10(F.greatest(F.col(f"m{i}"), F.lit(0)) + 1) / 6, 12) for i in range(len(extra))],
    )
    df = split.select("row", "words", bins.alias("bins"))
    for step in (
        HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="word_set"),
        Normalizer(p=2.0, inputCol="word_set", outputCol="word_part"),
        HashingTF(numFeatures=BIN_FEATURES, binary=True, inputCol="bins", outputCol="bin_part"),
        VectorAssembler(inputCols=["word_part", "bin_part"], outputCol="features"),
    ):
        df = step.transform(df)
    return df.select("row", "features")


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, iterations: int = 40
) -> FMClassificationModel | None:
    """Fits the machine on documents joined to `labels` (doc_id, quality of 0 or 1).

    Rows without an id or with another label are not used. With labels of one kind only, there is nothing to
    learn: the result is None, and `score_quality` then gives every document the score 1.0.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # At most max_documents rows of two numbers: safe to send to every executor.
    texts = docs.select("doc_id", "text", *[c for c in ("n_chars",) if c in docs.columns])
    known = texts.join(F.broadcast(chosen.withColumnRenamed("quality", "_quality")), "doc_id")
    train = with_features(known).select("features", F.col("row._quality").cast("double").alias("label"))
    train = train.repartition(8).persist()
    try:
        if train.select("label").distinct().count() < 2:
            return None
        machine = FMClassifier(factorSize=4, initStd=0.05, maxIter=iterations, stepSize=0.1, regParam=1e-4, seed=7)
        return machine.fit(train)
    finally:
        train.unpersist()


def _scored(docs: DataFrame, model: FMClassificationModel | None) -> DataFrame:
    """The packed rows with their score."""
    if model is None:
        return docs.select(packed(docs).alias("row"), F.lit(1.0).alias("score"))
    return model.transform(with_features(docs)).select("row", vector_to_array("probability")[1].alias("score"))


def score_quality(docs: DataFrame, model: FMClassificationModel | None) -> DataFrame:
    """Adds `score`, the probability of good quality, to every document.

    NULL and empty texts are scored like any other, from their statistics. An existing column `score` is replaced.
    Without a model every score is 1.0, so nothing is rejected for lack of evidence.
    """
    return unpacked(_scored(docs, model), "row", docs.columns, score=F.col("score"))


def held_out() -> Column:
    """Whether a document is kept apart from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, with the fold it belongs to."""
    docs = read_input(spark, root, "documents")
    model = fit_quality(docs, read_input(spark, root, "labels").where(~held_out()))
    return score_quality(docs.select("doc_id", "text", "n_chars"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is high enough, with their columns."""
    model = fit_quality(docs, read_input(spark, root, "labels").where(~held_out()))
    return unpacked(_scored(docs, model).where(F.col("score") >= KEEP_FROM), "row", docs.columns)
