"""Every query and every filtering stage over odd rows and over empty tables."""

import pytest

from quire.llm import (
    decontamination, divergence, licenses, packing, resampling, simhash, token_index, toxicity, url_rules, warc,
)

QUERIES = [
    divergence.document_quality, token_index.indexed_documents, resampling.importance_sample,
    licenses.document_licenses, url_rules.page_verdicts, warc.archived_pages, packing.packed_documents,
    toxicity.document_toxicity, simhash.document_fingerprints, decontamination.document_contamination,
]
STAGES = [
    divergence.keep_good_documents, resampling.keep_sampled_documents, simhash.keep_first_of_each_group,
    decontamination.drop_contaminated,
]


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_every_row(spark, tables, query):
    pages = query in (url_rules.page_verdicts, warc.archived_pages)
    # the long document fills several sequences
    expected = 7 if pages else 12
    got = query(spark, tables).collect()
    assert len({(r["doc_id"], r["piece"]) for r in got}) > 12 if query is packing.packed_documents else len(got) == expected


@pytest.mark.parametrize("query", QUERIES)
def test_queries_take_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_the_columns(spark, tables, empty_tables, stage):
    for folder in (tables, empty_tables):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()


def test_defined_results_of_odd_rows(spark, tables):
    prints = simhash.document_fingerprints(spark, tables).collect()
    assert {r["fingerprint"] for r in prints if r["doc_id"] in (1, 2, 3)} == {"0" * 16}
    assert {r["component_id"] for r in prints if r["doc_id"] in (6, 7)} == {4}  # the same shingles, many times over
    hits = {r["doc_id"]: r["n_hit"] for r in decontamination.document_contamination(spark, tables).collect()}
    assert hits[1] == hits[2] == hits[5] == 0 and hits[7] == 8 * 22
    verdicts = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.page_verdicts(spark, tables).collect()}
    assert verdicts[1] == verdicts[2] == ("", "", None, "allow")
    assert verdicts[3] == ("a.net", "", None, "allow")
    assert verdicts[4] == ("a.b.net", "/en/x", "net/", "block")
    assert verdicts[5] == ("www.example.net", "/en/", "example.net/en/", "allow")
    records = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, tables).collect()}
    assert records[1] == (0, "revisit", 2) and records[2] == (0, "response", None)
    assert records[3] == (1, "revisit", 5) and records[5] == (1, "response", None)
