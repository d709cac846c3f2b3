"""Corpus preprocessing pipeline: toxicity filtering, boilerplate removal, near-dedup, source mixing and tokenization.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    length,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.bpe import BytePairCodec, read_ranks
from lapsewatch.llm.line_dedup import remove_boilerplate
from lapsewatch.llm.mixing import apply_mix, cyclic_weights, plan_mix
from lapsewatch.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    VOCABULARY_FILE,
    read_table,
    train_toxicity_model,
)
from lapsewatch.llm.simhash import drop_simhash_duplicates
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import WORD_PATTERN
from lapsewatch.sources.files import Location, ManagedFolder, staging_folder
from lapsewatch.sources.scratch import checkpoint_root, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold, using a model trained on `sf_dir` labels. Null text counts as empty."""
    return docs.where(
        train_toxicity_model(docs, sf_dir).score(col("text")) < TOXICITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars` for modified documents.

    Modified documents with no words left are dropped. Unmodified ones are kept, even with null text or no words.
    """
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "source", "text", struct(docs["*"]).alias("document"))
    )
    is_changed = col("n_lines_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("document.n_chars"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.where(~is_changed | col("text").rlike(WORD_PATTERN))
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints within Hamming distance 4.

    Null and empty texts form one cluster. Rows with a null id are dropped.
    """
    return drop_simhash_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows, up to three copies each, so that word counts per source follow the source weights.

    A null source is treated as its own source. Documents without words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` for every row. Null and empty texts have no tokens."""
    token_ids = BytePairCodec(read_ranks(VOCABULARY_FILE)).encode(col("text"))
    encoded_df = docs.select("doc_id", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    The shared checkpoint directory holds only the current stage's input, intermediate tables and output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedFolder(
            spark, checkpoint_root(spark), prefix=f"lapsewatch-{name}-"
        )
        docs = _run_and_store_stage(stage, docs, sf_dir, f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under its name in `work_dir` and resume from the latest checkpoint.

    Checkpoints are committed atomically. Raises `ValueError` if `work_dir` was created from different input files.
    """
    _ensure_version_marker(spark, work_dir, _input_fingerprint(spark, sf_dir))
    paths = [f"{work_dir}/{name}" for name, _ in STAGES]
    n_completed = max(
        (
            stage_no
            for stage_no, path in enumerate(paths, 1)
            if Location(spark, path).exists()
        ),
        default=0,
    )
    docs = (
        spark.read.parquet(paths[n_completed - 1])
        if n_completed
        else read_table(spark, sf_dir, "documents")
    )
    for (_, stage), path in zip(STAGES[n_completed:], paths[n_completed:]):
        with staging_folder(spark, work_dir) as staging:
            _run_and_store_stage(stage, docs, sf_dir, f"{staging.path}/rows")
            staging.hand_over("rows", path)
        docs = spark.read.parquet(path)
    return docs


@scratch_scope()
def _run_and_store_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, path: str
) -> DataFrame:
    return store(stage(docs.sparkSession, docs, sf_dir), path)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [
        f"{str(sf_dir).rstrip('/')}/{name}.parquet" for name in ("documents", "labels")
    ]
    files_df = spark.read.load(
        table_paths, format="binaryFile", recursiveFileLookup=True
    )
    return str(
        files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
    )


def _ensure_version_marker(spark: SparkSession, work_dir: str, version: str) -> None:
    marker = Location(spark, f"{work_dir}/input_version.txt")
    if not marker.exists():
        with staging_folder(spark, work_dir) as staging:
            Location(spark, f"{staging.path}/version").create(version)
            staging.hand_over("version", marker.path)
    elif marker.text() != version:
        raise ValueError(
            f"{work_dir} holds the results of other documents or labels; choose a new folder"
        )
