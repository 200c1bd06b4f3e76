"""Test the built-in corpus queries on generated tables against SQL or Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import queries, secret_scan
from martwright.llm.__main__ import main
from martwright.llm.plain_sql import STATEMENTS
from tests.comparison import assert_matches_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(tables):
    return tables("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {
        row.doc_id: row.text or ""
        for row in queries.read_table(spark, folder, "documents").collect()
    }


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert assert_matches_sql(query(spark, folder), folder, STATEMENTS[query])


def test_secret_counts_and_hashes_match_brute_force(spark, folder, texts):
    actual = queries.document_secrets(spark, folder).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = brute_force.find_secrets(texts[row.doc_id], secret_scan.BASE_RULES)
        kind_counts = Counter(kind for *_, kind in spans)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_shards_contain_every_document_exactly_once(spark, folder, texts):
    actual = queries.document_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    shard_sizes = Counter(row.shard for row in actual)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in actual) == [
        (n, slot) for n in range(24) for slot in range(shard_sizes[n])
    ]


def test_packed_pieces_match_document_tokens_and_fill_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    sequence_lengths = defaultdict(int)
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for row in queries.packed_pieces(spark, folder).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048


def test_cli_extracts_article_from_every_page(spark, folder, tmp_path):
    main(["extract", folder, str(tmp_path / "articles")])
    articles_df = spark.read.parquet(str(tmp_path / "articles")).join(
        queries.read_table(spark, folder, "pages"), "page_id"
    )
    assert articles_df.count() == queries.read_table(spark, folder, "pages").count()
    for row in articles_df.collect():
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", row.html, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, lines))
