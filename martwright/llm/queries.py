"""Entry points that take `(spark, data_dir)` and apply each operator to a full table in a corpus directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from martwright.llm import (
    embedding_duplicates,
    html_extraction,
    language_id,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from martwright.llm.frames import text_or_empty
from martwright.runtime.paths import child

NUM_SHARDS = 24
# Storage overhead per record in bytes, in addition to its text.
RECORD_OVERHEAD = 8
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(child(data_dir, f"{table_name}.parquet"))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules for its language and source."""
    graded = quality_rules.grade(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return graded.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, using a model trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    predictions = language_id.identify(
        documents, language_id.train(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(col("spans"), "lang").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    scanned = secret_scan.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_secrets(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_secrets(base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in shards of equal row counts, clustered by language, source and size."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(
        metadata, ["lang", "source", "size"], NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, comparing only embeddings with the same label."""
    return embedding_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. A third of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    )
    return quality_classifier.score(documents, model).select(
        "doc_id", _is_held_out(3, 1), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(
        read_table(spark, data_dir, "documents"), default_tokenizer_file()
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mix that downweights larger-than-typical sources."""
    return mixing.schedule(read_table(spark, data_dir, "documents"))


def build_packing_layout(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_split(documents, tokenizer_file)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
