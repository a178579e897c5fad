"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve their
input columns, including extra columns of any name. Long texts are not truncated, and every stage accepts an empty
table. Each stage documents how it handles nulls and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm.corpus import releasing_shuffles
from cohortspark.llm.language_id import drop_rejected, train_language_model
from cohortspark.llm.packing import pack_documents, explode_pieces
from cohortspark.llm.queries import VOCABULARY, standard_mix
from cohortspark.llm.recompression import without_repeated_words
from cohortspark.llm.simhash import drop_near_duplicates
from cohortspark.scratch import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop documents it cannot confidently classify.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from training but still
    classified, and duplicate rows are kept or dropped together. Without any labels, no language can be identified.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group.

    Null and empty texts form one group, null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier in the corpus, and drop documents left empty.

    Null and empty texts pass through unchanged, and null ids sort last. Rows with the same id and text are not
    deduplicated against each other.
    """
    return without_repeated_words(docs, window=20)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target. Upsampled copies keep their id.

    Null and empty texts count as zero words, the null source sorts last, and duplicate rows are sampled equally often.
    """
    return standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with null ids.
    """
    return explode_pieces(pack_documents(docs, VOCABULARY)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
