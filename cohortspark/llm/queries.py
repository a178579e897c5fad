"""Queries that run each corpus operator with production settings, given a session and a folder of Parquet tables.

Results contain counts and digests instead of full texts, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.sql_text import columns
from cohortspark.llm.chat import Template, to_records, format_conversations
from cohortspark.llm.corpus import PassthroughColumns, split_words
from cohortspark.llm.language_id import identify_languages, train_language_model
from cohortspark.llm.mixing import Mix, round_robin_weights
from cohortspark.llm.packing import pack_documents, explode_pieces
from cohortspark.llm.quality import REPORTED, score_quality
from cohortspark.llm.recompression import remove_repeated_words
from cohortspark.llm.sharding import assign_shards, measure_documents
from cohortspark.llm.simhash import near_duplicate_groups
from cohortspark.llm.suffix_dedup import remove_repeated_bytes
from cohortspark.llm.voronoi import quantize, top_inner_products

VOCABULARY = "byte_bpe_50k.json"


def read_columns(
    spark: SparkSession, folder: str, table: str, *names: str
) -> DataFrame:
    """Read the named columns from ``<folder>/<table>.parquet``."""
    return PassthroughColumns(
        spark.read.parquet(f"{folder}/{table}.parquet"), *names
    ).rows.select(*names)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vectors = quantize(read_columns(spark, folder, "embeddings", "vec_id", "embedding"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, keeping identical texts in the same shard."""
    docs = measure_documents(read_columns(spark, folder, "documents", "doc_id", "text"))
    docs = docs.selectExpr(
        "* EXCEPT (text)", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    return assign_shards(docs, "size", "text_sha256", "doc_id", n_shards=40).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document counts and digests."""
    return remove_repeated_bytes(
        read_columns(spark, folder, "documents", "doc_id", "text"), 100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.length) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    docs = docs.selectExpr("*", "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out")
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and return per-document counts and digests."""
    return remove_repeated_words(
        read_columns(spark, folder, "documents", "doc_id", "text"), 20
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (total, span) -> total + span.length) AS n_removed",
        f"sha2(concat_ws(' ', {split_words('kept_text')}), 256) AS kept_sha256",
    )


REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN (SELECT doc_id, place + unnest(range(20)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, its quality score and whether it passes the quality filter."""
    scored = score_quality(
        read_columns(spark, folder, "documents", "doc_id", "text"), keep_text=False
    )
    return scored.rows.select("doc_id", *REPORTED, "base_failed", "kept", "quality")


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus word count, with round-robin source weights 5, 2, 1 and at most 2 epochs."""
    return Mix.of(docs, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return standard_mix(
        read_columns(spark, folder, "documents", "doc_id", "text", "source")
    ).allotments()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_columns(spark, folder, "documents", "doc_id", "text"), 3, 2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def conversation_digests(
    turns: DataFrame, template: Template = Template()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse the output back and compute digests.

    SHA-256 has no partial aggregation, so unlike formatting, this requires each conversation to fit in one row.
    """
    parts = format_conversations(
        to_records(turns, "conv_id", "turn"), template, parts_together=True
    ).selectExpr(
        "conv_id",
        "struct(part IS NULL AS is_last, part) AS place",
        "length(formatted) AS n_chars",
        f"{template.read_turns('formatted')} AS turns",
        f"{template.read_trained('formatted', 'loss_spans')} AS trained",
    )

    def concat_parts(text_sql: str) -> str:
        return f"concat_ws('', sort_array(collect_list(struct(place, {text_sql} AS text))).text)"

    transcript_sql = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    return parts.groupBy("conv_id").agg(
        *columns(
            n_turns="sum(size(turns))",
            turns_sha256=f"sha2({concat_parts(transcript_sql)}, 256)",
            loss_chars="sum(length(trained))",
            loss_sha256=f"sha2({concat_parts('trained')}, 256)",
            formatted_chars="sum(n_chars)",
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    sequences = pack_documents(
        read_columns(spark, folder, "documents", "doc_id", "text"), VOCABULARY
    )
    return explode_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
