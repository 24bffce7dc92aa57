"""Ids beyond the whole numbers of a double come back unchanged next to a missing one."""

import numpy as np
import pytest

from quarry.llm.near_dedup import near_duplicates
from quarry.llm.packing import pack_documents, tokenizer_definition
from quarry.llm.substring_dedup import remove_repeats
from quarry.llm.toxicity import SentenceModel, score_documents

IDS = [(1 << 60) + 1, (1 << 60) + 3, None]


@pytest.mark.parametrize("job", [
    near_duplicates, remove_repeats, lambda docs: pack_documents(docs, tokenizer_definition()),
    lambda docs: score_documents(docs, SentenceModel(np.zeros(1, np.uint64), np.zeros(1), -6.0)),
], ids=["near_duplicates", "remove_repeats", "pack_documents", "score_documents"])
def test_ids_stay(spark, job):
    docs = spark.createDataFrame([(i, f"text of row {n}") for n, i in enumerate(IDS)], "doc_id bigint, text string").coalesce(1)
    assert {r["doc_id"] for r in job(docs).collect()} == set(IDS)
