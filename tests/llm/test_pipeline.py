"""End-to-end tests verifying each pipeline stage's effect on the packed output."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.support import make_arrow_table, data_folder, make_df, collect_sorted_rows
from yardmart.llm.inputs import read_documents, tokenizer_file
from yardmart.sources.feeds import read_table


def test_pipeline_filters_deduplicates_and_redacts_injected_documents(spark, tmp_path):
    sf_dir = data_folder("sf0.01")
    clean_text = " ".join(f"the ant{i} and" for i in range(50))
    # The insult and the credential are synthetic test data.
    injected_docs = {
        -5: clean_text,
        -4: f"{clean_text} more",
        -3: "the idiot and the stupid clown",
        -2: "use password=5c0e97b2d41fa8360b here",
        -1: None,
    }
    corpus_df = read_documents(spark, sf_dir)
    rows = collect_sorted_rows(corpus_df) + [
        (doc_id, text, None, None, None) for doc_id, text in injected_docs.items()
    ]
    pq.write_table(
        make_arrow_table(corpus_df.schema, rows), tmp_path / "documents.parquet"
    )
    pq.write_table(
        read_table(spark, sf_dir, "labels").toArrow(), tmp_path / "labels.parquet"
    )

    tokens_by_doc = defaultdict(list)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    decode = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json"))).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items() if doc_id < 0
    } == {
        -5: clean_text,
        -2: "use password=[REDACTED] here",
        -1: "",
    }
    assert 0.7 < len(tokens_by_doc) / len(rows) < 0.9


def test_stages_preserve_schema_on_empty_input(spark):
    sf_dir = data_folder("sf0.001")
    empty_df = read_documents(spark, sf_dir).limit(0)
    results = [stage(spark, empty_df, sf_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 3
    assert all(result.isEmpty() for result in results)


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "the of", None, None),
        (1, None, "web", 3),
        (2, "", None, 0),
        (3, "the", "", 3),
    ]
    df = make_df(
        "doc_id long, text string, source string, n_chars long", [*rows, rows[-1]]
    )
    colliding_columns = ["id", "ids", "label", "length", "row", "score", "version"]
    df = df.selectExpr("*", *(f"'x' AS {name}" for name in colliding_columns))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        df = stage(spark, df, data_folder("sf0.001"))
    assert collect_sorted_rows(df) == [
        (*row, *"x" * len(colliding_columns)) for row in rows
    ]
    token_counts = set(
        collect_sorted_rows(
            pack(spark, df, data_folder("sf0.001")), "doc_id", "doc_tokens"
        )
    )
    assert token_counts == {(None, 3), (1, 1), (2, 1), (3, 2)}
