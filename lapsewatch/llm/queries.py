"""Queries that apply each corpus operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    to_json,
)

from lapsewatch.llm.bpe import BytePairCodec, read_ranks
from lapsewatch.llm.embedding_dedup import find_embedding_duplicates
from lapsewatch.llm.katz import fit_katz
from lapsewatch.llm.line_dedup import remove_boilerplate
from lapsewatch.llm.mixing import cyclic_weights, plan_mix
from lapsewatch.llm.simhash import find_simhash_duplicates
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.toxicity import ToxicityModel, fit_toxicity
from lapsewatch.llm.warc import read_warc, write_warc
from lapsewatch.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC-32 of its `doc_id` cast to string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out one of four folds."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~in_fold(2, 4)),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and connected component within its label, at a cosine threshold of 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and connected component (Hamming distance up to 4)."""
    components = find_simhash_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS)
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, and return word counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after normalizing obfuscated spelling, and flag the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(documents, data_dir).score(col("text"))
    scored = documents.select(
        "doc_id", in_fold(2, 4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    codec = BytePairCodec(read_ranks(VOCABULARY_FILE))
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip(col("text")).alias("text")
    )
    return tokenized.select(
        "doc_id",
        array_size("text.ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("text.ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model fitted on 90% of the corpus, and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_katz(documents.where(~in_fold(0, 10))).for_own_corpus()
    scores = model.score(documents)
    baseline = model.unigram_baseline(documents).withColumnRenamed("doc_id", "base_id")
    return scores.join(baseline, col("doc_id").eqNullSafe(col("base_id"))).select(
        "doc_id",
        in_fold(0, 10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read the records back."""
    folder = f"{scratch_folder(spark)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    records = read_warc(spark, folder, with_payloads=False).records
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
