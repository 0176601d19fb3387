"""From raw documents to packed training windows, stage by stage.

Each stage reads what the one before kept, as Parquet, and all but the last return the
columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.language_id import UNKNOWN, identify_languages, train_language_network
from perigee.llm.mixing import CORPUS_BALANCED, CORPUS_MOST, balance_documents, document_key, text_topic, word_count
from perigee.llm.packing import pack_documents
from perigee.llm.secret_scan import find_secrets, redact
from perigee.llm.simhash_dedup import near_duplicates
from perigee.plans.workspace import new_folder

#: Below this the network cannot tell the languages apart.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or a recognisable language; name the language where it is missing.

    Without any labelled document no language can be learned, and all documents stay.
    """
    network = train_language_network(docs)
    if network is None:
        return docs
    found = identify_languages(docs, network).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows are told apart by id and text, so different texts stay apart when ids repeat or are null.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    keyed = docs.withColumn("_row", row)
    groups = near_duplicates(keyed, id_col="_row")
    kept = groups.where(F.col("_row") == F.col("component_id")).select(F.col("_row").alias("kept_row"))
    single = keyed.join(kept, F.col("_row") == F.col("kept_row"), "left_semi")
    # Rows equal in id and text are rare; only a table that has them is searched for copies.
    repeated = not kept.groupBy("kept_row").count().where("count > 1").isEmpty()
    return (single.dropDuplicates(["_row"]) if repeated else single).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay."""
    found = find_secrets(docs, into="_secrets")
    text = redact(F.col("text"), F.col("_secrets"))
    clean = found.withColumn("text", text)
    return clean.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
                            .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic dominates the corpus."""
    mixed = balance_documents(docs.withColumn("topic", text_topic(F.col("text"))), CORPUS_BALANCED, CORPUS_MOST,
                              word_count(F.col("text")), document_key(F.col("doc_id"), F.col("text")))
    return mixed.where("sampled").select(docs.columns)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into training windows."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixture", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's output stays in the shared folder."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
