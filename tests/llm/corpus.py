"""Generate small test corpora. All words, pages and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.runtime.literals import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ta ne ri ko mu sa lo pi ka tu".split(),
    "bb": "sch ung ein ver ach ö keit tz ber ü".split(),
    "cc": "ма ни ро ку да ло пи же ст вы".split(),
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "row Kept score spans secrets position tie lot slot shard words kinds count _range _key_hash a.b".split()


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language, with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (id, text) or (id, text, lang, source) rows."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = create_local_dataframe(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, whitespace-only and very long texts, and a duplicate."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\r\n\x0b\x0c ", None, "web"),
        (9004, "123 456 !?", "aa", None),
        (9005, prose(9005, 60_000), "aa", "web"),
        (9006, "😀\u00a0é\x00 " + prose(9006, 80), None, None),
        (None, prose(9007, 80), "aa", "web"),
        (9008, prose(9008, 80), "aa", "web"),
        (9008, prose(9008, 80), "aa", "web"),
    ]


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))
