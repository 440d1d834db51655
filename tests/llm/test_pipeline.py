import hashlib
import shutil
from functools import partial

import pytest

import corpus_pipeline
from tests.compare import records
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    make_labels_df,
    generate_prose,
    generate_words,
)

BENCHMARK_TEXT = generate_prose("item", 30)
# Dummy password, used only for testing.
TEXT_WITH_SECRET = f"{generate_prose('leaky', 40)} password=correct-horse"
CONFLICTING_COLUMNS = dict.fromkeys(
    [
        "id",
        "row",
        "whole_row",
        "kept",
        "n_words",
        "matches",
        "contaminated",
        "n_tokens",
    ],
    "mine",
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus where documents 0-19 are clean, 20-39 are low quality, and the rest each have one defect."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(generate_prose(seed, 200) for seed in range(20)),
        *("$$ ".join(generate_words(seed, 200)) for seed in range(100, 120)),
    ]
    texts += [
        texts[0],
        apply_random_edits(texts[1], 0, 2),
        f"{generate_prose('host', 90)} {apply_random_edits(BENCHMARK_TEXT, 0, 3)}",
        TEXT_WITH_SECRET,
        None,
        "too short",
    ]
    documents(spark, texts, n_chars="0").write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, quality=[1] * 20 + [0] * 18).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, [BENCHMARK_TEXT]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_leaves_clean_documents_unchanged(spark, corpus_dir):
    expected = {seed: generate_prose(seed, 200) for seed in range(20)} | {
        43: TEXT_WITH_SECRET.replace("correct-horse", "[SECRET]")
    }
    digests = {
        row["doc_id"]: row["decoded_sha256"]
        for row in records(corpus_pipeline.run(spark, corpus_dir))
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    started_stages = []

    def run_pipeline(**conditions):
        def apply_filter(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(apply_filter, name)) for name in conditions],
        )
        return [
            row["doc_id"]
            for row in collect_sorted_by_id(
                corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
            )
        ]

    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline(
            low="doc_id < 6", even="IF(doc_id = 5, raise_error('stopped midway'), true)"
        )
    for _ in range(2):
        assert run_pipeline(low="doc_id < 6", even="doc_id % 2 = 0") == [0, 2, 4]
    assert started_stages == ["low", "even", "even"]


def test_rejects_work_dir_when_inputs_change(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    input_dir = str(shutil.copytree(corpus_dir, tmp_path / "corpus"))
    corpus_pipeline.run(spark, input_dir, f"{tmp_path}/work")
    documents(spark, ["another item"]).toDF("item_id", "text").write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/work")


def test_drops_documents_matching_short_or_cjk_items_but_keeps_shared_instruction(
    spark, tmp_path
):
    instruction = generate_prose("instruction", 19)
    contaminated_texts = [
        "天地玄黄宇宙洪荒日月盈昃辰宿列张",
        "photosynthesis chlorophyll mitochondria",
        BENCHMARK_TEXT.replace(" ", "\u00a0"),
    ]
    items = [
        *contaminated_texts[:2],
        BENCHMARK_TEXT,
        "No",
        *(f"{instruction} {generate_prose(seed, 20)}" for seed in range(50)),
    ]
    documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_docs = corpus_pipeline.drop_contaminated(
        spark,
        documents(spark, [*contaminated_texts, instruction, "no way"]),
        str(tmp_path),
    )
    assert [row["text"] for row in collect_sorted_by_id(clean_docs)] == [
        instruction,
        "no way",
    ]


def test_drops_document_quoting_part_of_benchmark_item(spark, corpus_dir):
    texts = [
        f"{generate_prose('host', 90)} {' '.join(BENCHMARK_TEXT.split()[5 : 5 + n_words])}"
        for n_words in (12, 16)
    ]
    clean_docs = corpus_pipeline.drop_contaminated(
        spark, documents(spark, texts), corpus_dir
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_docs)] == [0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(
    spark, corpus_dir, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose("twice", 50)] * 2,
        generate_prose("no id", 50),
    ]
    ids = [*range(8), 8, 8, None]
    rows = collect_sorted_by_id(
        stage(
            spark,
            documents(spark, texts, ids, lang=None, **CONFLICTING_COLUMNS),
            corpus_dir,
        )
    )
    n_dropped = 7 if name == "quality_rules" else 0
    assert [row["doc_id"] for row in rows] == ids[n_dropped:]
    if name != "bpe_encoding":
        assert (
            rows
            == [
                {"doc_id": doc_id, "text": text, "lang": None, **CONFLICTING_COLUMNS}
                for doc_id, text in zip(ids, texts)
            ][n_dropped:]
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, corpus_dir, name, stage):
    assert records(stage(spark, documents(spark, []), corpus_dir)) == []


def test_mask_secrets_updates_n_chars(spark, corpus_dir):
    masked = corpus_pipeline.mask_secrets(
        spark, documents(spark, [TEXT_WITH_SECRET, None], n_chars="0"), corpus_dir
    )
    assert [row["n_chars"] for row in collect_sorted_by_id(masked)] == [
        len(TEXT_WITH_SECRET) - len("correct-horse") + len("[SECRET]"),
        None,
    ]
