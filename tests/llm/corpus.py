"""Small test corpora. All texts, pages and URLs are synthetic, including the malformed ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc_key content length members bucket size serial draw copies digest node root block tokens leaf line
    line_no line_nos template count weight target score label kept keep_id rejected_by n_words token_ids decoded
    lang_pred location links host path rule verdict payload page original col pos _position dotted.name
    tree position levels proof subroot rank_pos table segment term terms docs counts lengths rank pii spans matched
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, n_words: int = 80, syllables: str = "ka lo mi ra tu ne so vi de pa"
) -> str:
    """Generate seeded random text with twelve words per line and almost no repeated phrases."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "ka",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["documents"])


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


EDGE_CASE_DOCUMENTS = [
    *(
        make_document(
            doc_id, generate_text(doc_id, 50 + 7 * doc_id), source=f"s{doc_id % 4}"
        )
        for doc_id in range(24)
    ),
    make_document(30, None),
    make_document(31, ""),
    make_document(32, " \t\r\n\x0b\x0c"),
    make_document(33, "one"),
    make_document(34, "ONE", source=None),
    make_document(35, "12 345 !?", lang=None),
    make_document(36, "\u00a0\u2003\x1c\x85 É é \x00 😀😀 a\u0301\u2028b", source="😀"),
    make_document(37, "it's<|endoftext|>  <|endoftext|>\n", source="\uffee"),
    make_document(38, generate_text("long", 120_000)),
    make_document(39, "a" * 200_000),
    make_document(40, "spam and eggs " * 20_000),
    make_document(41, generate_text(1, 57).replace(" ", "  "), source=None),
    make_document(42, generate_text(2, 64).upper(), source=""),
    make_document(43, generate_text(20, 190) + " with a new ending", lang=None),
    make_document(44, generate_text("same id")),
    make_document(44, generate_text("other text")),
    *[make_document(45, generate_text("repeated row"))] * 3,
    make_document(None, generate_text("no id")),
    make_document(None, generate_text(3, 71)),
    make_document(-1, generate_text(4, 78)),
    (None, None, None, None, None),
]
EDGE_CASE_LABELS = [
    (*label, 0)
    for label in [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 0),
        (3, None),
        (40, 0),
        (None, 1),
        (999, 1),
    ]
]
EDGE_CASE_PAGES = [
    (1, "http://Example.ORG/es/1", "é" * 500),
    (2, "https://example.net/a b\r\nWARC-Type: é", "é" * 500),
    (3, None, "x" * 999),
    (4, "no scheme", "x" * 999),
    (5, "", None),
    (6, "http://example.com/de/", ""),
    *[(7, "http://example.net/twice", generate_text("page", 400))] * 2,
    (None, "http://example.net/unnumbered", generate_text("page", 400)),
    (
        8,
        "http://example.net/long",
        "<p>\r\n\r\nWARC/1.1\r\n" + generate_text("long", 300_000),
    ),
    (None, None, None),
]
EDGE_CASE_BENCHMARK = [
    (1, generate_text(3, 20)),
    (1, generate_text(5, 8)),
    *[(2, "One, ONE; oNe! spam")] * 2,
    (3, None),
    (4, ""),
    (5, "unheard-of"),
    (6, "é 😀😀 345 it S"),
    (7, generate_text("long", 3_000)),
    (None, generate_text("repeated row", 30)),
]
