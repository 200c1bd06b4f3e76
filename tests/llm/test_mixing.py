from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from martwright.llm.mixing import MixConfig, interleave, schedule
from tests.llm.corpus import make_documents_df, make_edge_case_rows, uses_python_workers


def make_corpus_rows(sizes: dict) -> list[tuple]:
    return [
        (n, f"text {n}", "aa", source)
        for n, source in enumerate(Counter(sizes).elements())
    ]


def assert_is_pfair(rows: list) -> None:
    """Assert that released blocks are scheduled earliest deadline first and each stream's absolute lag stays below 1."""
    blocks = {(row.stream, row.block): row for row in rows if row.slot is not None}
    weights = {
        row.stream: Fraction(row.weight).limit_denominator() for row in blocks.values()
    }
    allocated = Counter()
    for slot in range(1 + max(row.slot for row in rows if row.selected)):
        windows = [
            (ceil((allocated[n] + 1) / weight), n, floor(allocated[n] / weight))
            for n, weight in weights.items()
        ]
        deadline, stream, release = min(
            window for window in windows if window[2] <= slot
        )
        row = blocks.pop((stream, allocated[stream]))
        assert (row.release, row.slot, row.deadline, row.selected) == (
            release,
            slot,
            deadline,
            True,
        )
        allocated[stream] += 1
        assert all(
            abs(allocated[n] - weight * (slot + 1)) < 1 for n, weight in weights.items()
        )
    assert not any(row.selected for row in blocks.values())


def test_high_weight_source_respects_release_times(spark, many_partitions):
    weights = {"heavy": 70, None: 10} | {f"light{n}": 2 for n in range(10)}
    docs_df = make_documents_df(
        spark,
        make_corpus_rows(
            {source: 5 * weight for source, weight in weights.items()} | {"unwanted": 9}
        ),
    )
    scheduled_df = schedule(docs_df, MixConfig(weights, block_documents=2, frame=100))
    rows = scheduled_df.collect()
    assert_is_pfair(rows)
    normalized_weights = {source: weight / 100 for source, weight in weights.items()}
    assert {row.source: row.weight for row in rows} == normalized_weights | {
        "unwanted": None
    }
    assert all(
        row.selected == (row.source != "unwanted") for row in rows
    ) and not uses_python_workers(scheduled_df)


def test_interleave_respects_weights_and_slot_order(spark):
    docs_df = make_documents_df(
        spark, make_corpus_rows({"large": 900, "small": 100}), clashing=True
    )
    mixed_df = interleave(
        docs_df, MixConfig({"large": 3, "small": 1}, block_documents=1)
    )
    sources = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs_df.columns and sources.count("small") == 100
    assert sources.count("large") == pytest.approx(300, abs=3)
    assert all(
        abs(sources[:count].count("small") - count / 4) < 1
        for count in range(len(sources))
    )


def test_default_mix_downsamples_large_sources_and_continues_past_tiny_sources(spark):
    sizes = {"large": 8000, None: 1, "tiny": 1} | {f"usual{n}": 500 for n in range(16)}
    scheduled_df = schedule(
        make_documents_df(spark, make_corpus_rows(sizes)), MixConfig(block_documents=1)
    )
    selected_counts = dict(
        scheduled_df.filter("selected").groupBy("source").count().collect()
    )
    # The typical document's source has 2,000 documents, giving the large source an effective size of 4,000.
    assert selected_counts == pytest.approx(sizes | {"large": 4000}, rel=0.02)


def test_schedule_handles_edge_case_rows_and_more_sources_than_slots(spark):
    rows = (
        make_corpus_rows({"web": 400} | {f"rare{n}": 1 for n in range(60)})
        + make_edge_case_rows()
    )
    actual = schedule(
        make_documents_df(spark, rows, clashing=True),
        MixConfig(temperature=1, block_documents=1, frame=20),
    ).collect()
    assert_is_pfair(actual)
    assert (
        len({row.slot for row in actual}) == len(rows)
        and len({row.stream for row in actual}) == 62
    )


def test_thousands_of_small_sources_keep_all_their_documents(spark):
    small_sizes = {f"small{n}": 9 for n in range(2000)} | {
        f"single{n}": 1 for n in range(500)
    }
    scheduled_df = schedule(
        make_documents_df(spark, make_corpus_rows(small_sizes | {"large": 9000}))
    )
    selected_counts = dict(
        scheduled_df.filter("selected").groupBy("source").count().collect()
    )
    assert sum(selected_counts.get(source, 0) for source in small_sizes) == sum(
        small_sizes.values()
    )
    # The typical document's source has 83 documents, so the large source's quota is 864.3, rounded up to 217 blocks.
    assert selected_counts["large"] == 4 * 217


@pytest.mark.parametrize("frame", [50, 3600])
def test_weights_that_do_not_divide_the_frame_stay_exact(spark, many_partitions, frame):
    weights = {"heavy": 613, "middle": 211} | {f"light{n}": n for n in range(1, 19)}
    docs_df = make_documents_df(
        spark,
        make_corpus_rows(
            {source: 9 + weight // 2 for source, weight in weights.items()}
        ),
    )
    config = MixConfig(
        {source: weight / 1000 for source, weight in weights.items()},
        block_documents=1,
        frame=frame,
    )
    rows = schedule(docs_df, config).collect()
    assert all(
        row.weight
        == pytest.approx(weights[row.source] / sum(weights.values()), rel=1e-12)
        for row in rows
    )
    assert_is_pfair(rows)
    assert all(row.selected for row in rows if row.source == "heavy")
    assert all(row.release <= row.slot < row.deadline for row in rows) and len(
        {row.slot for row in rows}
    ) == len(rows)


def test_empty_table(spark):
    assert interleave(make_documents_df(spark, [])).count() == 0
