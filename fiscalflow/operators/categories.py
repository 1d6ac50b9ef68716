"""Expense categories learned from the registry, in place of per-document model calls.

Training rows are the text documents (XML and PDF uploads) whose content hash
is registered with a non-blank category; labels are the categories folded to
upper case without accents, so the two vocabularies in use meet.  The model
is a Spark ML pipeline (regex tokens over folded text, hashed term
frequencies, IDF, multinomial logistic regression): feature hashing needs no
vocabulary on the driver, and every fitting step is a distributed
aggregation.  A deterministic split on the content hash holds out a share of
the labelled rows for measuring accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.documents import decode_utf8_dropping_invalid, fingerprint
from fiscalflow.functions.text import fold, is_blank
from fiscalflow.operators.documents import read_documents

TEXT_KINDS = ("xml", "pdf")


def holdout_bucket(imagem_hash: Column, buckets: int = 10) -> Column:
    """A stable bucket 0..buckets-1 from the first 8 hex digits of the content hash."""
    return (F.conv(F.substring(imagem_hash, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def labelled_documents(docs: DataFrame, registry: DataFrame, test_buckets: int = 2) -> DataFrame:
    """Every text upload with ``texto`` (folded), its registered category if any, and its set.

    ``conjunto`` is ``treino`` or ``teste`` for labelled rows (by hash bucket)
    and ``novo`` for uploads without a registered category.
    """
    text = read_documents(docs).filter(F.col("kind").isin(*TEXT_KINDS)).select(
        "upload_id",
        fingerprint(F.col("content")).alias("imagem_hash"),
        fold(decode_utf8_dropping_invalid(F.col("content"))).alias("texto"),
    )
    labels = (
        registry.filter(F.col("imagem_hash").isNotNull() & ~is_blank(F.col("tipo_despesa")))
        .select("imagem_hash", fold(F.trim("tipo_despesa")).alias("categoria"))
        .groupBy("imagem_hash")
        .agg(F.max("categoria").alias("categoria"))
    )
    joined = text.join(labels, "imagem_hash", "left")
    conjunto = (
        F.when(F.col("categoria").isNull(), F.lit("novo"))
        .when(holdout_bucket(F.col("imagem_hash")) < test_buckets, F.lit("teste"))
        .otherwise(F.lit("treino"))
    )
    return joined.withColumn("conjunto", conjunto)


def fit_category_model(train: DataFrame, num_features: int = 1 << 15, max_iter: int = 50) -> PipelineModel:
    """Fit the pipeline on rows with ``texto`` and ``categoria``."""
    indexer = StringIndexer(inputCol="categoria", outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="texto", outputCol="tokens", pattern="[^A-Z0-9]+", toLowercase=False, minTokenLength=2)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[indexer, tokens, tf, idf, lr]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="categoria_prevista", labels=labels)
    return PipelineModel(stages=[*model.stages, back])


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``categoria_prevista`` and ``confianca`` (the predicted class probability)."""
    scored = model.transform(rows)
    return scored.withColumn("confianca", F.array_max(vector_to_array(F.col("probability")))).drop(
        "label", "tokens", "tf", "features", "rawPrediction", "probability", "prediction"
    )


def learn_expense_categories(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """Train on the labelled training set; predict for every text upload.

    Returns ``(upload_id, imagem_hash, conjunto, categoria, categoria_prevista, confianca)``.
    """
    out_cols = ["upload_id", "imagem_hash", "conjunto", "categoria", "categoria_prevista", "confianca"]
    rows = labelled_documents(docs, registry)
    train = rows.filter(F.col("conjunto") == "treino")
    if train.limit(1).count() == 0:
        # Nothing registered to learn from yet: no model, no predictions.
        return rows.select(
            *out_cols[:4], F.lit(None).cast("string").alias("categoria_prevista"), F.lit(None).cast("double").alias("confianca")
        )
    return predict_categories(fit_category_model(train), rows).select(*out_cols)


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Share of held-out rows whose predicted category equals the registered one."""
    test = predictions.filter(F.col("conjunto") == "teste")
    row = test.agg(F.avg((F.col("categoria") == F.col("categoria_prevista")).cast("double"))).first()
    return row[0]
