"""Jobs that run the corpus operators on a directory of ``documents``, ``labels`` and ``embeddings`` Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a row-level report. Large outputs are summarized as counts and
checksums so that runs can be compared; the underlying operators return them in full.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.bpe import round_trip_documents
from tillwatch.llm.fingerprints import fingerprint_documents
from tillwatch.llm.language_model import train_class_model
from tillwatch.llm.license_templates import KEY_PHRASES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import plan_mix, source_key
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.llm.permutation_index import PermutationIndex
from tillwatch.llm.quality import co_train, extract_features
from tillwatch.llm.running import with_exclusive_prefix_sums
from tillwatch.llm.sharding import shard_by_kd_tree
from tillwatch.llm.texts import limit_text_batches
from tillwatch.llm.token_store import TokenStore
from tillwatch.llm.tokenizing import TokenizerFile
from tillwatch.storage.scratch import resolve_output_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` other rows by inner product for each embedding whose id is a multiple of ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_stride == 0), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by :func:`assign_round_robin_weights`, keeping the word count; return each document's allocation."""
    documents = read_table(spark, data_dir)
    allocation = plan_mix(documents, assign_round_robin_weights(documents)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def assign_round_robin_weights(documents: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... ``max_weight``, 1, 2, ... to the sources, ordered by name with nulls last."""
    sources = documents.select("source", source_key().alias("key")).distinct()
    numbered = with_exclusive_prefix_sums(sources, [], ["key"], number=F.lit(1))
    return numbered.select("source", (F.col("number") % max_weight + 1).alias("weight"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 256-byte Lempel-Ziv phrase fingerprint for each document."""
    return fingerprint_documents(read_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose 5-word shingles overlap by at least 75%, and flag one per group to keep."""
    return group_near_duplicates(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Partition documents into shards of nearly equal byte size, clustered by language, source and length.

    ``law`` names the balancing criterion. ``grown_shard`` is always null because changing the shard count moves
    every split point, so a document's new shard can't be predicted.
    """
    assignment = shard_by_kd_tree(read_table(spark, data_dir), shards=shards).assignment
    criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", criterion, "shard", "slot", grown_shard
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license matches: key phrase positions, all labels found, and the maximum coverage."""
    key_phrase_names = [template.name for template in KEY_PHRASES]
    findings = scan_licenses(read_table(spark, data_dir))
    findings = findings.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(key_phrase_names))
    )
    return findings.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_distinct("spans.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word-level BPE vocabulary; return digests of the ids and decoded text."""
    tokenizer = TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir)
    return round_trip_documents(read_table(spark, data_dir), tokenizer).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Train a class-based bigram model with one fold held out, and score every document with it.

    A document's fold is the CRC-32 of its id as a string, modulo ``folds``. Rows with a null id are used for training.
    """
    limit_text_batches(spark)
    documents = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(
        held_out_fold
    )
    model = train_class_model(documents.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the byte-level BPE ids of all documents to ``token_store``; return a per-document summary of the files."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    path = f"{resolve_output_path(spark, out_dir)}/token_store"
    stored = TokenStore.write(
        read_table(spark, data_dir), path, tokenizer, end_id
    ).documents(packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train the quality classifier from ``labels``, and return each document's score and keep flag."""
    features = extract_features(read_table(spark, data_dir))
    return co_train(features, read_table(spark, data_dir, "labels")).score(features)


JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        nearest_neighbours,
        source_mix,
        document_fingerprints,
        near_duplicate_groups,
        balanced_shards,
        license_findings,
        bpe_round_trip,
        language_model_scores,
        token_files,
        quality_scores,
    )
}
