import os

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from sectorsift.common.scratch import spill
from sectorsift.llm.plans import VOCABULARY_FILE
from sectorsift.llm.tables import SCHEMAS
from tests.helpers import count_python_operators, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_article(seed, n_words=120):
    return " ".join(
        f"the {generate_text(seed * 10_000 + part, 5)}" for part in range(n_words // 6)
    )


def write_benchmark(tables_dir, items):
    table = pa.table(
        {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        }
    )
    pq.write_table(table, tables_dir / "benchmark.parquet")
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_article(90, 12)
    item = generate_article(91, 30)
    texts = {doc_id: f"{generate_article(doc_id)}\n{footer}" for doc_id in range(12)}
    texts |= {
        20: footer,
        21: generate_article(3),
        22: mutate_words(generate_article(4), 1, 0),
        23: f"{generate_article(23)} {item}",
    }
    texts |= {24: generate_article(24, 30_000), **dict(enumerate(EDGE_CASE_TEXTS, 30))}
    rows = [
        (doc_id, text, None, f"site{doc_id}" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, rows, SCHEMAS["documents"])
    docs = with_conflicting_columns(docs, "kept", "component_id", "n_lines_removed")
    tables_dir = write_benchmark(tmp_path, [item])
    columns = docs.columns
    dropped_by_stage = {}
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spill(stage(spark, docs, tables_dir))
        assert docs.columns == columns
        rows_by_id = {row.doc_id: row for row in rows_of(docs)}
        dropped_by_stage[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )
    assert list(dropped_by_stage.values()) == [set(range(30, 37)), {20}, {21, 22}, {23}]
    assert rows_by_id[5][1:] == (
        generate_article(5),
        None,
        "site5",
        len(generate_article(5)),
        "extra",
        "extra",
        "extra",
    )

    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    tokens = {
        row.doc_id: row.token_ids
        for row in rows_of(corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir))
    }
    assert tokens == {
        doc_id: reference.encode(row.text, add_special_tokens=False).ids
        for doc_id, row in rows_by_id.items()
    }


def test_keeps_one_copy_of_widely_mirrored_article(spark):
    text = f"{generate_article(1)}\n{generate_article(2)}"
    docs = documents(
        spark,
        [(n, text, "en", f"site{n}", len(text)) for n in range(15)],
        SCHEMAS["documents"],
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, spill(corpus_pipeline.strip_boilerplate(spark, docs, "")), ""
    )
    assert [(row.doc_id, row.text) for row in rows_of(deduplicated)] == [(0, text)]


def test_deduplication_drops_duplicate_rows_and_null_ids(spark):
    rows = [(1, generate_article(1), "en", "a", 0)] * 3 + [
        (None, generate_article(2), "en", "a", 0),
        (2, generate_article(3), "en", "a", 0),
    ]
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, rows, SCHEMAS["documents"]), ""
    )
    assert sorted(row.doc_id for row in rows_of(deduplicated)) == [1, 2]


def test_tokenise_uses_one_python_worker_per_task(spark):
    assert (
        count_python_operators(
            corpus_pipeline.tokenise(
                spark, documents(spark, [generate_article(1), None]), ""
            )
        )
        == 1
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path, [])).count() == 0
