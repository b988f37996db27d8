"""End-to-end tests that each pipeline stage is applied to the full output of the previous stage."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows
from tillwatch.llm.jobs import WORD_TOKENIZER
from tillwatch.llm.tokenizing import TokenizerFile
from tillwatch.storage.files import run_concurrently


@pytest.fixture(scope="module")
def runs(
    spark, data_dir, odd_documents, no_documents, tmp_path_factory
) -> dict[str, dict[str, list[dict]]]:
    """Return the input rows and each stage's output rows for the provided, edge-case and empty datasets."""
    base_dir = tmp_path_factory.mktemp("pipeline")
    input_dirs = {"given": data_dir}
    for name, documents_df in {"odd": odd_documents, "empty": no_documents}.items():
        input_dirs[name] = str(base_dir / name)
        documents_df.write.parquet(f"{input_dirs[name]}/documents.parquet")
        labels_df = documents_df.selectExpr(
            "doc_id", "int(doc_id NOT IN (7, 8)) AS quality"
        )
        labels_df.write.parquet(f"{input_dirs[name]}/labels.parquet")

    def run_pipeline(name: str) -> dict[str, list[dict]]:
        corpus_pipeline.run(spark, input_dirs[name], str(base_dir / "out" / name))
        paths = {
            stage: base_dir / "out" / name / stage
            for stage, _ in corpus_pipeline.STAGES
        }
        paths["input"] = f"{input_dirs[name]}/documents.parquet"
        return {stage: pq.read_table(path).to_pylist() for stage, path in paths.items()}

    return dict(
        zip(
            input_dirs,
            run_concurrently(
                spark, *(lambda name=name: run_pipeline(name) for name in input_dirs)
            ),
        )
    )


def get_texts_by_id(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_pipeline_filters_then_deduplicates_then_mixes(runs, data_dir):
    stages = runs["given"]
    filtered = get_texts_by_id(stages["quality"])
    deduplicated = get_texts_by_id(stages["near_duplicates"])
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.97 * len(labels)
    assert (
        sorted(deduplicated)
        == sorted(set(brute_force.find_connected_components(filtered).values()))
        != sorted(filtered)
    )

    copies = Counter(row["doc_id"] for row in stages["mixing"])
    assert copies.keys() < deduplicated.keys() and 1 < max(copies.values()) <= 3
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in deduplicated.items()
    }
    assert sum(word_counts[doc_id] for doc_id in copies.elements()) == pytest.approx(
        sum(word_counts.values()), rel=0.03
    )


@pytest.mark.parametrize("name", ["given", "odd", "empty"])
def test_preserves_row_values_and_encodes_all_mixed_rows(runs, name):
    stages = runs[name]
    reference = TokenizerFile.read(WORD_TOKENIZER).load()
    input_rows = {row["doc_id"]: row for row in stages["input"]}
    for stage in ("quality", "near_duplicates", "mixing"):
        assert all(row == input_rows[row["doc_id"]] for row in stages[stage])
    assert Counter(row["doc_id"] for row in stages["bpe"]) == Counter(
        row["doc_id"] for row in stages["mixing"]
    )
    assert all(
        row["ids"] == reference.encode(input_rows[row["doc_id"]]["text"]).ids
        for row in stages["bpe"]
    )
    assert bool(stages["bpe"]) == bool(input_rows)


def test_final_stage_decodes_token_ids_for_every_row(
    spark, odd_documents, no_documents, data_dir
):
    reference = TokenizerFile.read(WORD_TOKENIZER).load()
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = reference.encode(text or "").ids
        expected[
            doc_id,
            tuple(ids),
            sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        ] += 1
    rows = corpus_pipeline.encode_tokens(spark, odd_documents, data_dir).collect()
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded_sha256) for row in rows)
        == expected
    )
    assert corpus_pipeline.encode_tokens(spark, no_documents, data_dir).isEmpty()
