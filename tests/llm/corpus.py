"""Small test corpora that cover edge cases. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.scratch import create_small_df

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus two that need quoting.
CLASHING_COLUMNS = (
    """bucket count cuts fields fingerprint hits id identity keys kept_text label length
    n_words number offset position rank rejected row score shard slot _block _place _position
    a.b c`d""".split()
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEPARATORS = (" ", " ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c")
_WORDS = "ab Ab cd, e É é f-g hi. 7 漢字 🙂 j\xa0k l\x00m n\x1co".split(" ")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(num_words)
    )


def make_edge_case_documents(seed: int = 0, longest: int = 30_000) -> list[Document]:
    """Generate documents with shared passages, plus null, empty, very long and duplicate ones."""
    rng = random.Random(seed)
    passages = [random_text(rng, size) for size in (3, 10, 49, 50, 51, 120)]
    texts = [
        random_text(rng, rng.randrange(30)).join(
            rng.choices(passages, k=rng.randrange(4))
        )
        for _ in range(60)
    ]
    documents = list(zip(rng.sample(range(-20, 80), len(texts)), texts))
    documents += [
        *[(100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, " Two words")],
        (105, random_text(rng, longest) + passages[-1].strip()),
        (106, "same " * 200),
        (2**62, "same " * 60),
        *[(None, passages[-1])] * 2,
        (None, None),
        *documents[:3],
        (documents[3][0], passages[-1] + random_text(rng, 60)),
    ]
    return rng.sample(documents, len(documents))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_COLUMNS if name not in rows.columns]
    return rows.select("*", *(lit(name).alias(name) for name in names))


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a three-partition DataFrame of the documents, including all clashing columns."""
    df = create_small_df(spark, documents, "doc_id long, text string")
    return with_clashing_columns(df.repartition(3))


def assert_columns_preserved(result: DataFrame, source: DataFrame) -> None:
    """Assert that column names and types match the source and clashing columns are unchanged."""
    assert result.dtypes == source.dtypes
    row = result.first()
    assert all(row[name] == name for name in CLASHING_COLUMNS)
