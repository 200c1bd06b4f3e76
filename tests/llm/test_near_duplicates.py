import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import near_duplicates
from martwright.llm.components import find_connected_components
from martwright.llm.minhash import BBitMinHash, build_shingle_sets
from martwright.llm.tiles import assign_tiles
from martwright.runtime.literals import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    prose,
)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_minhash_similarity_is_unbiased_and_matches_standard_error(bits):
    minhash, errors = BBitMinHash(bits=bits), []
    for seed in range(300):
        words = [
            f"{seed}w{n}" for n in range(random.Random(seed).choice([8, 80, 800]) + 4)
        ]
        offset = (len(words) - 4) // 8
        signatures, _ = minhash.sketch(
            build_shingle_sets(
                pa.array([" ".join(words[offset:]), " ".join(words[:-offset])]), 5
            )
        )
        errors.append(minhash.similarity(*signatures) - 0.75)
    assert abs(np.mean(errors)) < 0.008
    assert np.std(errors) == pytest.approx(minhash.standard_error(0.75), rel=0.2)


def test_groups_match_brute_force_around_the_threshold(spark, settings, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    edit_chain = [prose(1, 200)]
    shared_prefix = prose(2, 70)
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    variants = [
        replace_random_words(prose(3, 200), seed, 1 + seed % 7) for seed in range(120)
    ]
    prefixed_texts = [
        f"{shared_prefix} {prose(100 + seed, 8 + seed // 4)}" for seed in range(60)
    ]
    numbers = " ".join(map(str, range(11)))
    short_texts = [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        numbers,
        numbers[2:] + " 11",
        None,
        "",
        " ",
    ]
    texts = edit_chain + variants + variants[:30] + prefixed_texts + short_texts
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-20))

    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = near_duplicates.find_groups(
            make_documents_df(spark, texts_by_id.items())
        ).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == brute_force.group_near_duplicate_texts(texts_by_id)
    assert all(
        row.n_shingles == len(brute_force.shingles(texts_by_id[row.doc_id]))
        for row in actual
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_deduplicate_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9100, replace_random_words(prose(9005, 60_000), 1, 100)),
        (9101, prose(9007, 80)),
    ]
    rows += [
        (9102, prose(1, 80)),
        (9102, prose(2, 80)),
        (9103, replace_random_words(prose(2, 80), 1, 1)),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        *range(9001, 9007),
        9008,
        9101,
        9102,
    ]


def test_empty_table(spark):
    assert near_duplicates.deduplicate(make_documents_df(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark, many_partitions):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(200, 260)),
        (7, 7),
    ]
    actual = dict(
        find_connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiled_join_yields_each_probe_member_pair_once_with_bounded_tile_size(spark):
    column_exprs = (
        "id % 10 = 0 AS bucket",
        "id % 3 > 0 AS is_probe",
        "id % 4 > 0 AS is_member",
        "1 AS load",
    )
    input_df = spark.range(300).selectExpr("id", *column_exprs)
    tiled_df = assign_tiles(input_df, ["bucket"], "id", 20)

    def collect_pairs(df, join_keys):
        pairs_df = (
            df.filter("is_probe")
            .alias("p")
            .join(df.filter("is_member").alias("m"), join_keys)
        )
        return sorted(pairs_df.select("p.id", "m.id").collect())

    assert collect_pairs(tiled_df, ["bucket", "tile"]) == collect_pairs(
        input_df, ["bucket"]
    )
    assert (
        max(
            row["count"] for row in tiled_df.groupBy("bucket", "tile").count().collect()
        )
        < 70
    )
