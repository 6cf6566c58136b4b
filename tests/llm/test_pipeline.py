import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dailybars.llm import bpe
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose


def run_pipeline(spark, data_dir, input_rows):
    pq.write_table(
        documents(spark, input_rows).toArrow(), data_dir / "documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_output_tokens_reflect_every_pipeline_stage(
    spark, tmp_path, byte_bpe, library_ids
):
    # Source "a" has 500 of 1,400 words and 5/7 of the weight, so it is upsampled 2x.
    clean_rows = [(n, generate_prose(n, 90), "b") for n in range(10)]
    input_rows = [
        (n, f"{text}\nAll rights reserved", source) for n, text, source in clean_rows
    ]
    input_rows += [
        (20, f"{generate_prose(0, 90)} again", "a"),
        (21, generate_prose(1, 90), None),
        input_rows[2],
    ]
    input_rows += [(30 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    # The password is a dummy test value.
    input_rows += [
        (50, f"{generate_prose(50, 498)} password: correct-horse-battery", "a")
    ]

    result = run_pipeline(spark, tmp_path, input_rows)
    decoded_rows = rows(bpe.decode(result, byte_bpe), "doc_id", "text", "token_ids")
    redacted_text = f"{generate_prose(50, 498)} password: [SECRET]"
    assert [text for doc_id, text, _ in decoded_rows if doc_id >= 10] == [
        redacted_text
    ] * 2
    excerpts = [(doc_id, text) for doc_id, text, _ in decoded_rows if doc_id < 10]
    assert sum(len(text.split()) for _, text in excerpts) == 400
    assert all(text in clean_rows[doc_id][1] for doc_id, text in excerpts)
    assert all(
        np.frombuffer(ids, "<u4").tolist() == library_ids(text)
        for _, text, ids in decoded_rows
    )


@pytest.mark.parametrize("given", [[], [(None, None, None), (1, "too short", "a")]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, given):
    result = run_pipeline(spark, tmp_path, given)
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert rows(result) == []
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
