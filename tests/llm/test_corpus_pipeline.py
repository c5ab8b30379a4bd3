from collections import Counter

import corpus_pipeline
from grainhouse.llm.queries import WORD_BPE
from tests.llm import brute_force
from tests.llm.samples import table


def test_each_stage_correctly_transforms_previous_stage_output(
    spark, small_extracts, library_ids, tmp_path
):
    source_df = docs_df = spark.read.parquet(f"{small_extracts}/documents.parquet")
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage_inputs.append(dict(sorted(docs_df.select("doc_id", "text").collect())))
        stage(spark, docs_df, small_extracts).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    raw, filtered, line_deduped, doc_deduped, span_deduped = stage_inputs

    assert filtered.items() < raw.items() and len(filtered) > 0.7 * len(raw)
    assert (
        filtered
        != line_deduped
        == dict(
            zip(
                filtered, brute_force.remove_duplicate_lines(filtered.values(), 1, 2, 3)
            )
        )
    )
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in line_deduped.items()
    }
    roots = brute_force.hamming_components(fingerprints.values(), 3)
    canonical_ids = {
        roots[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(fingerprints.items())
    }.values()
    assert (
        line_deduped
        != doc_deduped
        == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
    )
    expected_words = dict(
        zip(
            doc_deduped,
            brute_force.remove_duplicate_spans(list(doc_deduped.values()), 35),
        )
    )
    assert doc_deduped != span_deduped
    assert {
        doc_id: brute_force.split_words(text) for doc_id, text in span_deduped.items()
    } == expected_words

    packed = dict.fromkeys(span_deduped, b"")
    for piece in docs_df.orderBy("piece").collect():
        packed[piece.doc_id] += piece.ids
    expected_ids = {
        doc_id: [*library_ids(WORD_BPE, text), 1]
        for doc_id, text in span_deduped.items()
    }
    assert packed == {
        doc_id: brute_force.binary(token_ids)
        for doc_id, token_ids in expected_ids.items()
    }


def test_pipeline_handles_edge_case_and_empty_inputs(
    cramped_spark, documents, tmp_path
):
    table(cramped_spark, documents).write.parquet(str(tmp_path / "documents.parquet"))
    first_pieces = (
        corpus_pipeline.run(cramped_spark, str(tmp_path)).filter("piece = 0").collect()
    )
    expected_doc_ids = (
        [None, None, -5, 7, 9, 10, 11, 12, 15, 17, 18, 18] if documents else []
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(expected_doc_ids)
