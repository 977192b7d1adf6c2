"""End-to-end tests for the corpus pipeline. The credential is synthetic."""

import re
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    LABEL_SCHEMA,
    LONG_TEXT,
    create_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import create_df
from tillhouse.llm.corpus import BYTE_BPE_FILE, get_tokenizer_path
from tillhouse.sources.scratch import materialize

pytestmark = pytest.mark.overlapped

PIECES_SCHEMA = (
    "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


def create_data_dir(path, docs, labels=()):
    docs.write.parquet(str(path / "documents.parquet"))
    create_df(docs.sparkSession, labels, LABEL_SCHEMA).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [prose(seed, Random(seed).randint(60, 600)) for seed in range(250)]
    noisy_texts = [prose(seed).replace(" ", "### ") for seed in range(300, 305)]
    secret_text = prose(400) + '\npassword = "made-up-value"'
    texts = [
        *clean_texts,
        *noisy_texts,
        "Too short.",
        clean_texts[0],
        clean_texts[1] + " More.",
        secret_text,
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)), 0)
        for doc_id in range(len(clean_texts) + 3)
    ]
    pieces_df = corpus_pipeline.run(
        spark, create_data_dir(tmp_path, create_documents(spark, texts), labels)
    )

    tokens_by_doc = {}
    for row in pieces_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    expected = dict(enumerate(clean_texts[1:], start=1)) | {
        256: clean_texts[0],
        258: secret_text.replace("made-up-value", "[REDACTED]"),
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_pipeline_handles_edge_case_rows_and_preserves_schema(spark, tmp_path):
    docs = input_df = create_edge_case_documents(spark)
    data_dir = create_data_dir(tmp_path, docs, [(1, 1, None), (None, None, None)])
    *filter_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
    assert sorted(row.text for row in docs.collect()) == sorted(
        [LONG_TEXT, *map(prose, (1, 8, 9, 10))]
    )
    assert {row.doc_id for row in packing_stage(spark, docs, data_dir).collect()} == {
        2,
        6,
        8,
        None,
    }
