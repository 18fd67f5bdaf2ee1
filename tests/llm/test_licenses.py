import random
import re

import pytest

from tests.llm.corpus import (
    create_documents_df,
    random_text,
    uses_python_udf,
    read_texts,
    with_clashing_columns,
)
from tests.support import final_plan, collect_sorted
from threadloom.llm import queries
from threadloom.llm.license_templates import COMMON_LICENSES, Template
from threadloom.llm.licenses import ScanSettings, scan_licenses


def word_bigrams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:]))


def brute_force_license_matches(docs):
    """Return ``(doc_id, license, family, containment)`` rows by comparing each full text with every template."""
    templates = [
        (template, word_bigrams(template.text)) for template in COMMON_LICENSES
    ]
    matches = []
    for doc_id, text in docs:
        doc_bigrams = word_bigrams(text)
        scores = [
            (template, len(bigrams & doc_bigrams) / len(bigrams))
            for template, bigrams in templates
        ]
        matches += [
            (doc_id, template.license, template.family, score)
            for template, score in scores
            if score >= 0.85
            and score
            == max(
                other_score
                for other, other_score in scores
                if other.family == template.family
            )
        ]
    return sorted(matches)


def test_license_scan_matches_brute_force(spark, data_dir):
    result_df = queries.license_scan(spark, data_dir)
    assert collect_sorted(result_df.drop("first_word")) == brute_force_license_matches(
        read_texts(data_dir)
    )
    assert result_df.select("license").distinct().count() == 5
    assert not uses_python_udf(final_plan(result_df))


def test_detects_edited_licenses_at_every_offset(spark):
    rng, texts = random.Random(0), []
    for template in COMMON_LICENSES:
        for n_edits in (0, 0, 1, 1, 2, 3, 6):
            words = template.text.split()
            for _ in range(n_edits):
                i = rng.randrange(len(words) + 1)
                words[i : i + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
            texts.append(
                f"{random_text(1, len(texts) % 5)} {' '.join(words)} {random_text(2, len(texts) % 3)}"
            )
    expected = brute_force_license_matches(enumerate(texts))
    assert sum(containment < 1 for *_, containment in expected) > 20
    assert (
        collect_sorted(
            scan_licenses(create_documents_df(spark, enumerate(texts))).drop(
                "first_word"
            )
        )
        == expected
    )


def test_handles_edge_case_rows_without_broadcast_joins(spark, no_broadcasts):
    notice = "// RELEASED under\n// the MIT license!"
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, f"{random_text(1, 80_000)} {notice} {notice}"),
    ]
    result_df = scan_licenses(with_clashing_columns(create_documents_df(spark, rows)))
    assert collect_sorted(result_df) == [
        (None, "MIT", "MIT notice", 1.0, 80_001),
        (3, "MIT", "MIT notice", 1.0, 1),
    ]


def test_distant_shingles_do_not_match(spark):
    templates = [Template("own", "own", "one two three four five six")]
    docs = create_documents_df(
        spark,
        [
            (1, f"one two three four {random_text(1, 50)} four five six"),
            (2, "One, two, three, four, five, six."),
        ],
    )
    assert collect_sorted(scan_licenses(docs, templates).select("doc_id")) == [(2,)]


def test_handles_empty_input_and_rejects_short_templates(no_docs):
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(no_docs, [Template("short", "short", "word")])


@pytest.mark.parametrize(
    "shingles, similarity", [(2, 2 / 4), (3, 3 / 4), (7, 3 / 5), (60, 1)]
)
def test_lsh_band_count_bounds_false_negative_rate(shingles, similarity):
    assert (1 - similarity**3) ** ScanSettings().bands(shingles) <= 1e-9
