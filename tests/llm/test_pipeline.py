"""End-to-end tests for the corpus pipeline, from documents to packed token ids."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sendledger.llm.queries import get_tokenizer_path
from sendledger.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.corpus import edge_case_rows, random_prose, write_documents
from tests.support import collect_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: random_prose(doc_id, 80) for doc_id in range(100, 140)}
    rejected_texts = {
        200: "too short",
        201: random_prose("junk", 80).replace(" ", "### "),
        202: clean_texts[100],
        203: clean_texts[101].replace(" ", "", 1),
        204: f"{clean_texts[102]} postscript",
    }
    rows = [
        (doc_id, text, "xx", "a")
        for doc_id, text, *_ in [
            *(clean_texts | rejected_texts).items(),
            *edge_case_rows(),
        ]
    ]
    pieces_df = corpus_pipeline.run(spark, write_documents(tmp_path, rows))

    copy_counts = dict(
        collect_rows(pieces_df.filter("start = 0").groupBy("doc_id").count())
    )
    assert copy_counts.keys() == {*clean_texts, 4, -7, 8, None}
    assert {copy_counts[doc_id] for doc_id in clean_texts} == {1, 2}
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, ids in collect_rows(pieces_df.filter("doc_id >= 100"), "doc_id", "ids"):
        *text_ids, eos_id = np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        assert (tokenizer.decode(text_ids), eos_id) == (clean_texts[doc_id], 1)


def test_returns_empty_result_when_all_documents_are_filtered(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, [(1, None, None, None)])
    )
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
