from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dealwright.llm.queries import SENTENCEPIECE_MODEL
from dealwright.llm.tables import SCHEMAS, tokenizer_path
from dealwright.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table


def make_corpus(spark, texts):
    rows = [
        (i, text, "en", ("a", "b", None)[i % 3], None) for i, text in enumerate(texts)
    ]
    return table(spark, rows, SCHEMAS["documents"])


def test_each_stage_produces_expected_output(spark):
    clean_texts = [*map(prose, range(29)), prose(29, 50_000)]
    # The password is a dummy test value.
    text_with_secret = f"{prose(30)} password=hunter22"
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        f"{clean_texts[1]} again",
        prose(33).upper(),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_corpus(spark, texts).withColumns(
        {"kept": lit(False), "shard": lit("own")}
    )
    docs, columns, outputs = docs.union(docs.filter("doc_id = 2")), docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    assert [row.doc_id for row in outputs["quality_rules"]] == sorted([*range(33), 2])
    assert [row.doc_id for row in outputs["near_dedup"]] == [*range(31)]
    redacted = [*clean_texts, f"{prose(30)} [SECRET]"]
    assert [(r.text, r.n_chars) for r in outputs["secret_scan"]] == [
        (t, len(t)) for t in redacted
    ]
    doc_counts = Counter(row.doc_id for row in outputs["source_mix"])
    assert {*doc_counts.values()} == {1, 2} and doc_counts[30] == 2
    tokenizer = SentencePieceProcessor(tokenizer_path(SENTENCEPIECE_MODEL))
    expected = [
        (row.doc_id, tokenizer.encode(redacted[row.doc_id]))
        for row in outputs["source_mix"]
    ]
    assert [(row.doc_id, row.token_ids) for row in outputs["sentencepiece"]] == expected


@pytest.mark.parametrize(("texts", "rows"), [([], 0), ([None, prose(1), prose(1)], 1)])
def test_run_reads_documents_from_directory(spark, tmp_path, texts, rows):
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == rows
