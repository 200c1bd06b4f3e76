"""Main text extraction from web pages using per-host wrapper induction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.tiles import map_groups
from martwright.llm.wrappers import SiteCounts, extract_articles, fingerprint_page
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
TEXT_FINGERPRINTS_SCHEMA = """host string, panel bigint, digest bigint,
    texts array<struct<path: bigint, text: bigint, chars: int, link_chars: int>>"""
PATH_COUNT_COLUMNS = ("pages", "chars", "link_chars", "recurring_chars")


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 48) -> DataFrame:
    """Extract the article from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Each host's pages are hashed into buckets (`panel`) of about `pages_per_wrapper` and aligned within them, which
    spreads large hosts across tasks. Boilerplate text is counted across all pages of a host, which requires an
    extra parsing pass for hosts with multiple buckets.

    Null pages and pages without an article return empty text. Pages without a host are processed individually.
    Duplicate rows are preserved, but count as one page when learning the template. If several sections score
    equally, the first is chosen as the article. A null `page_id` stays null, empty input returns no rows, and
    other columns are ignored.
    """
    host = coalesce(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    utf8_columns = (make_valid_utf8(name).alias(name) for name in ("url", "html"))
    df = pages.select(col("page_id").cast("bigint"), *utf8_columns, host.alias("host"))
    bucket_counts = df.groupBy("host").agg(
        ceil(count("*") / pages_per_wrapper).alias("panels")
    )
    bucket_id = pmod(xxhash64("page_id", "url", "html"), coalesce("panels", lit(1)))
    bucketed_df = skew_join(
        df, materialize(bucket_counts.where("panels > 1")), "host"
    ).withColumn("panel", bucket_id)
    host_counts = _aggregate_host_counts(bucketed_df.where("panels > 1 AND host != ''"))
    with_counts = bucketed_df.drop("panels").unionByName(
        host_counts, allowMissingColumns=True
    )
    texts = map_groups(
        with_counts,
        ["host", "panel"],
        _extract_page_groups,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _aggregate_host_counts(bucketed_df: DataFrame) -> DataFrame:
    """Return one row per `host` and `panel`, with host-wide `counts` for that bucket's paths and recurring texts."""
    fingerprint_fn = partial(
        _fingerprint_batches,
        to_arrow_schema(StructType.fromDDL(TEXT_FINGERPRINTS_SCHEMA)),
    )
    fingerprints = bucketed_df.select("host", "panel", "html").mapInArrow(
        fingerprint_fn, TEXT_FINGERPRINTS_SCHEMA
    )
    tie_breaker = struct(
        xxhash64("texts").alias("layout"), monotonically_increasing_id().alias("row")
    )
    fingerprints = materialize(fingerprints.withColumn("copy", tie_breaker))
    digests = fingerprints.groupBy("digest").agg(
        F.min("copy").alias("first"), count("*").alias("copies")
    )
    deduped = skew_join(
        fingerprints, materialize(digests.where("copies > 1")), "digest"
    ).where("first IS NULL OR copy = first")

    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    texts = deduped.select(inline("texts"))
    recurring = materialize(
        texts.groupBy("path", "text")
        .agg(count("*").alias("times"), *char_sums)
        .where("times > 1")
    )
    partial_counts = (
        texts.selectExpr(
            "path", "0 AS pages", "chars", "link_chars", "0 AS recurring_chars"
        )
        .union(
            deduped.selectExpr(
                "explode(array_distinct(texts.path))", "1", "0", "0", "0"
            )
        )
        .union(recurring.selectExpr("path", "0", "0", "0", "chars"))
    )
    paths = materialize(
        partial_counts.groupBy("path").agg(
            *(F.sum(name).alias(name) for name in PATH_COUNT_COLUMNS)
        )
    )

    lookup_keys = fingerprints.select("host", "panel", inline("texts")).drop(
        "chars", "link_chars"
    )
    joined = skew_join(
        lookup_keys, recurring.select("path", "text", "times"), ["path", "text"]
    )
    joined = skew_join(
        joined.withColumn("text", expr("IF(times > 1, text, NULL)")), paths, "path"
    ).fillna(0, PATH_COUNT_COLUMNS)
    counts = collect_set(struct("path", "text", "times", *PATH_COUNT_COLUMNS))
    return joined.distinct().groupBy("host", "panel").agg(counts.alias("counts"))


def _fingerprint_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        fingerprints = (
            fingerprint_page(host.as_py(), html.as_py())
            for host, html in zip(batch["host"], batch["html"])
        )
        yield pa.record_batch(
            [batch["host"], batch["panel"], *map(list, zip(*fingerprints))],
            schema=schema,
        )


def _extract_page_groups(
    batch: pa.RecordBatch, panels: list[slice]
) -> Iterator[np.ndarray]:
    for panel in panels:
        rows = batch[panel]
        # Sort for determinism: the template depends on page order, which is not guaranteed after a shuffle.
        pages = (
            rows.drop_columns("counts")
            .filter(rows["counts"].is_null())
            .sort_by("html")
            .to_pydict()
        )
        host = pages["host"][0]
        counts = _build_site_counts(host, rows["counts"].flatten().to_pylist())
        sites = [pages["html"]] if host else [[markup] for markup in pages["html"]]
        texts = [text for site in sites for text in extract_articles(site, counts)]
        yield np.array([pages["page_id"], pages["url"], texts], object)


def _build_site_counts(host: str, entries: list[dict]) -> SiteCounts | None:
    path_counts = {
        entry["path"]: [entry[name] for name in PATH_COUNT_COLUMNS] for entry in entries
    }
    text_counts = {
        (entry["path"], entry["text"]): entry["times"]
        for entry in entries
        if entry["times"]
    }
    return SiteCounts(host, path_counts, text_counts) if entries else None
