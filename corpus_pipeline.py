"""Turn raw documents into training tokens: quality filtering, near-deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.bpe import encode_and_decode_documents
from tillwatch.llm.jobs import WORD_TOKENIZER, read_table, assign_round_robin_weights
from tillwatch.llm.mixing import plan_mix
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.quality import co_train, extract_features
from tillwatch.llm.texts import limit_text_batches
from tillwatch.llm.tokenizing import TokenizerFile
from tillwatch.storage.files import write_folder
from tillwatch.storage.scratch import resolve_output_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier co-trained on ``docs`` and the ``labels`` table. Drop null and blank texts."""
    limit_text_batches(spark)
    with scratch_scope():
        model = co_train(extract_features(docs), read_table(spark, sf_dir, "labels"))
    return model.filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest ID. Rows with a null ID are retained."""
    limit_text_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to a 1:2:3 word count ratio, with up to three copies per document. Copies keep their ID."""
    return plan_mix(docs, assign_round_robin_weights(docs)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row using the word-level vocabulary in ``$TOKENIZER_DIR``.

    Return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded_sha256``, the digest of the text decoded from the token IDs.
    """
    limit_text_batches(spark)
    encoded_df = encode_and_decode_documents(docs, TokenizerFile.read(WORD_TOKENIZER))
    return encoded_df.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written under ``out_dir`` and read back for the next."""
    output_path = resolve_output_path(spark, out_dir)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_folder(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
