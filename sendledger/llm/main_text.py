"""Main-text extraction from web pages, using a conditional random field (CRF) to label each block.

Sequence labelling takes neighbouring blocks into account, so a one-word paragraph inside an article is
kept while a long sentence inside a footer is dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.llm.batches import slice_batches
from sendledger.llm.crf import FeatureSequence, CrfModel, train_crf
from sendledger.llm.html_blocks import parse_page
from sendledger.llm.page_features import NUM_TRANSITION_TYPES, extract_block_features
from sendledger.llm.rows import bounded_sample
from sendledger.llm.text import sanitize_text

_EXAMPLES_SCHEMA = "lot bigint, features array<array<string>>, joints array<bigint>, labels array<boolean>"


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_bytes: int = 32 << 20
) -> CrfModel:
    """Train a CRF on a random sample of at most ``max_pages`` labelled pages and ``max_bytes`` of HTML.

    ``labelled_pages`` must have ``html`` and ``main_blocks``, the texts of the headings, paragraphs and other
    blocks in the article. Rows with a null in either are ignored. A model trained on no examples extracts no text.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            examples = []
            for row in batch.to_pylist():
                page, main_texts = parse_page(row["html"]), {
                    " ".join(text.split()) for text in row["main_blocks"]
                }
                if page.blocks:
                    labels = [block.text in main_texts for block in page.blocks]
                    examples.append(
                        {
                            "lot": row["lot"],
                            **extract_block_features(page)._asdict(),
                            "labels": labels,
                        }
                    )
            if examples:
                yield pa.RecordBatch.from_pylist(examples)

    valid_pages = labelled_pages.filter(
        F.col("html").isNotNull() & F.col("main_blocks").isNotNull()
    )
    pages = valid_pages.select(
        sanitize_text("html").alias("html"),
        F.array_compact("main_blocks").alias("main_blocks"),
    )
    sample = bounded_sample(pages, "html", max_pages, max_bytes).withColumn(
        "lot", F.xxhash64("html")
    )
    examples = sorted(
        sample.mapInArrow(build_examples, _EXAMPLES_SCHEMA).collect(),
        key=lambda example: example.lot,
    )
    sequences = [
        FeatureSequence(example.features, example.joints) for example in examples
    ]
    return train_crf(
        sequences, [example.labels for example in examples], NUM_TRANSITION_TYPES
    )


def extract_main_text(pages: DataFrame, model: CrfModel) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text`` (its article blocks in page order, joined by a space).

    Character references are decoded and whitespace is collapsed. Malformed HTML is parsed on a best-effort basis.
    Null or empty pages, and pages without an article, get an empty text. Runs in one scan without a shuffle.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = [
                extract_page_text(html, model) for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns(["text"]).append_column(
                "text", pa.array(texts, batch["text"].type)
            )

    html_pages = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return html_pages.mapInArrow(extract_batches, html_pages.schema)


def extract_page_text(html: str, model: CrfModel) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    return " ".join(
        block.text
        for block, is_main in zip(
            page.blocks, model.decode(extract_block_features(page))
        )
        if is_main
    )
