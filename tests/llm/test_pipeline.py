"""Pipeline tests on a corpus with injected defects. Its toxic and low-quality text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.queries import read
from tests.compare import assert_rows
from tests.llm.corpus import LABELS_SCHEMA, build_document_table, generate_prose

FOOTER = "Sign up for our letter."
TOXIC = set(range(200, 220))
JUNK = set(range(220, 262))
COPIES = set(range(262, 268))


def write_corpus(output_dir: Path, rows: list[dict], labels: list[dict]) -> str:
    pq.write_table(build_document_table(rows), output_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    rng = Random(6)
    texts = [
        generate_prose(rng, 90) + f"\n{FOOTER}" * (10 <= doc_id < 40)
        for doc_id in range(199)
    ]
    texts.append(generate_prose(rng, 20_000))
    texts += [f"{generate_prose(rng, 90)} You are an idiot." for _ in TOXIC]
    texts += [generate_prose(rng, 90).replace(" ", " | ") for _ in range(40)] + [
        None,
        "",
    ]
    texts += [texts[0]] * len(COPIES) + [texts[1], f"{texts[2]} more"]
    rows = [
        {"text": text, "source": f"site {doc_id % 10}" if doc_id != 7 else None}
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        {**rows[3], "doc_id": 3},
        {"doc_id": None, "text": generate_prose(rng, 90), "n_chars": None},
    ]
    labels = [
        {
            "doc_id": doc_id,
            "toxic": int(doc_id in TOXIC),
            "quality": int(doc_id not in JUNK),
        }
        for doc_id in range(len(texts))
    ]
    return write_corpus(tmp_path, rows, labels)


def test_each_stage_removes_only_its_target_defects(spark, corpus_dir, tmp_path):
    extra_columns = {
        name: F.lit(name) for name in ("score", "row", "removed_lines", "digest")
    }
    docs_df = input_df = read(spark, corpus_dir, "documents").withColumns(extra_columns)
    remaining_ids = [*range(270), 3, None]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, JUNK, COPIES, {3, 268, 269}]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(
            docs_df.select("doc_id", *extra_columns),
            [(doc_id, *extra_columns) for doc_id in remaining_ids],
        )
    assert_rows(
        docs_df.filter(F.col("text").contains(FOOTER)).select("doc_id"), [(10,)]
    )
    assert_rows(docs_df.filter(F.col("n_chars") != F.length("text")), [])


def test_run_packs_clean_documents_and_deletes_intermediate_checkpoints(
    spark, corpus_dir
):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), list(zip([*range(200), None]))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert not list(checkpoint_dir.glob(f"rollbook/{name}-*"))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])), [])
