"""Corpus jobs of ``(spark, data_dir)`` over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm import examples, language, lexicon, mixing, neighbours, packing, personal, quantisation, simhash, substrings, toxicity
from fiscalflow.llm.texts import read_tokenizer, stored
from fiscalflow.sources.tables import read_table


def _share(parts: int):
    """Remainder that splits documents into learning and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cleaned = substrings.drop_repeats(read_table(spark, data_dir, "documents"))
    # A text that loses nothing keeps its own white space; the digest is of its words.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs, _share(4) != 2)
    return language.identify(docs, model).select("doc_id", (_share(4) == 2).alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.pieces(docs, read_tokenizer("word_bpe_49k.json")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest by pattern, and all spans."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"), personal.train(examples.labelled()))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels, _share(5) != 0))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (_share(5) == 0).alias("held_out"), "score", predicted, "toxic_sentences")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    decoded = lexicon.decode(lexicon.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each, with sources weighted 3, 1 and 2 in turn."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    taken = (F.col("copies") * F.col("size") + F.col("rest")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code of every vector, its error and the error of all vectors with its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = quantisation.train(vectors)
    if books is None:
        nothing = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], nothing)
    coded = stored(quantisation.encode(vectors, books, carry=("label",)), "codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(stored(labels, "label_errors"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
