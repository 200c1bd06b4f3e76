"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from martwright.llm.arrays import split_by_bytes
from martwright.llm.byte_network import ByteNetwork, split_into_chunks, fit
from martwright.llm.frames import pack_row_struct, text_or_empty, unpack_row_struct
from martwright.runtime.literals import create_local_dataframe
from martwright.runtime.scratch import materialize

SUB_BATCH_BYTES = 1 << 18


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 32 << 20,
) -> ByteNetwork:
    """Train on the full text of a sample of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Sampling is hash-based and capped at `max_documents` texts and `max_bytes` bytes. Duplicate rows count
    once, a document with both labels counts once per label, and null ids and labels are ignored.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id", "quality")).limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").distinct()
    examples = materialize(
        examples.withColumn("lot", xxhash64("doc_id", "quality", "text"))
    )

    sizes = examples.selectExpr("lot", "length(text) AS size").filter(
        f"size <= {max_bytes}"
    )
    sizes = sizes.orderBy("lot").take(max_documents)
    sample_keys = [
        (row.lot,)
        for row, total in zip(sizes, accumulate(row.size for row in sizes))
        if total <= max_bytes
    ]
    sample_keys_df = broadcast(
        create_local_dataframe(documents.sparkSession, sample_keys, "lot bigint")
    )
    sample = examples.join(sample_keys_df, "lot", "semi").toArrow().sort_by("lot")
    return fit(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def score(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add `score`, the probability of quality 1 based only on the full `text`, and `predicted` (1 if score >= 0.5).

    Null text is scored as an empty string, and identical texts get the same score. No shuffle is needed.
    Duplicate rows are preserved, and empty input returns no rows. Other columns pass through unless their
    names collide with the new ones.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        batch_scores = (
            model.probabilities(split_into_chunks(batch))
            for batch in split_by_bytes(texts, SUB_BATCH_BYTES)
        )
        return pa.concat_arrays([pa.array(scores) for scores in batch_scores])

    scored = pack_row_struct(documents, score=predict_proba(col("text").cast("binary")))
    return unpack_row_struct(
        scored.withColumn("predicted", expr("int(score >= 0.5)")), "score", "predicted"
    )
