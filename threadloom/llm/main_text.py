"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterable
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.crf import Chain, ChainModel
from threadloom.llm.page_blocks import Page
from threadloom.llm.page_layouts import generate_layout_examples

# Training sample limits: maximum pages per table and maximum bytes per page.
TRAINING_PAGES = 100
TRAINING_PAGE_BYTES = 256 << 10
LAYOUT_PAGES = 300


def train_block_model(
    pages: DataFrame | None = None,
    labelled: DataFrame | None = None,
    training_pages: int = TRAINING_PAGES,
    seed: int = 0,
) -> ChainModel:
    """Train the block classifier on labelled pages from up to three sources.

    The sources are the built-in layouts, a seeded sample of ``labelled`` rows of ``(html, text)``, and a seeded sample
    of ``pages`` weakly labelled by their ``article`` or ``main`` element. To keep the model from relying on one kind of
    feature, the data is augmented with landmark-free copies of sampled pages and landmark-only copies of layouts.
    """
    examples = [
        (page.chain(), labels)
        for page, labels in _align_block_labels(
            generate_layout_examples(LAYOUT_PAGES, seed)
        )
    ]
    examples += [(_keep_landmark_features(chain), labels) for chain, labels in examples]
    sampled = []
    if labelled is not None:
        sampled += _align_block_labels(
            _sample_pages(
                labelled.select("html", "text").dropna(), training_pages, seed
            )
        )
    if pages is not None:
        landmark_pages = pages.select("html").filter(
            F.col("html").contains("<article") | F.col("html").contains("<main")
        )
        parsed = (
            Page.parse(html)
            for (html,) in _sample_pages(landmark_pages, training_pages, seed)
        )
        sampled += [
            (page, labels) for page in parsed if any(labels := page.marked_as_content())
        ]
    examples += [
        (view.chain(), labels)
        for page, labels in sampled
        for view in (page, page.without_landmarks())
    ]
    return ChainModel.fit(examples)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the main content blocks in page order, one per line.

    Each page is parsed in full, even if malformed or deeply nested. Pages are processed independently, so there is no
    shuffle and duplicate rows are preserved. Null pages and pages without main content produce an empty string. Any
    existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), model) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract("html")).drop("html")


def main_text(html: str | None, model: ChainModel) -> str:
    page = Page.parse(html)
    return "\n".join(
        block.text
        for block, is_main in zip(page.blocks, model.decode(page.chain()))
        if is_main
    )


def _keep_landmark_features(chain: Chain) -> Chain:
    features = [
        [name for name in names if name.startswith(("zone=", "within="))]
        for names in chain.features
    ]
    return Chain(features, chain.joined)


def _sample_pages(pages: DataFrame, count: int, seed: int) -> list[tuple]:
    """Sample up to ``count`` pages by a seeded hash of their HTML. Duplicate pages share a hash and count once."""
    hashed = pages.filter(F.octet_length("html") <= TRAINING_PAGE_BYTES).withColumn(
        "lot", F.xxhash64(F.lit(seed), "html")
    )
    sample_keys = [
        row.lot
        for row in hashed.select("lot").distinct().orderBy("lot").limit(count).collect()
    ]
    return sorted(
        map(
            tuple,
            hashed.filter(F.col("lot").isin(sample_keys))
            .dropDuplicates(["lot"])
            .drop("lot")
            .collect(),
        )
    )


def _align_block_labels(
    labelled: Iterable[tuple[str, str]],
) -> list[tuple[Page, list[bool]]]:
    """Return each parsed page with its block labels: true for blocks that align with a line of the main text."""
    examples = []
    for html, text in labelled:
        page = Page.parse(html)
        lines = [" ".join(line.split()) for line in text.split("\n")]
        runs = SequenceMatcher(
            None, [block.text for block in page.blocks], lines, autojunk=False
        ).get_matching_blocks()
        main_indices = {i for run in runs for i in range(run.a, run.a + run.size)}
        examples.append((page, [i in main_indices for i in range(len(page.blocks))]))
    return examples
