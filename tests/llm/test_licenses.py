import random

import regex

from forecourt.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from forecourt.llm.licenses import WindowBands, find_licenses
from forecourt.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    load_sample_rows,
)
from tests.support import data_dir, get_executed_plan


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def find_reference_matches(text):
    doc_shingles = shingles(text)
    for template_index, template in enumerate(COMMON_TEMPLATES):
        template_shingles = set(shingles(template.text))
        if len(overlap := template_shingles.intersection(doc_shingles)) >= (
            1 if template.whole else 0.8
        ) * len(template_shingles):
            yield template.license, template_index, len(overlap) / len(
                template_shingles
            ), min(map(doc_shingles.index, overlap))


def assert_finds_all(result_df, rows):
    actual = [
        (row.doc_id, list(map(tuple, row.matches))) for row in result_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, sorted(find_reference_matches(text))) for doc_id, text in rows),
        key=str,
    )


def test_query_matches_brute_force_template_search(spark):
    result_df = document_licenses(spark, data_dir("sf0.01"))
    assert_finds_all(result_df, load_sample_rows("sf0.01"))
    license_names = {name for row in result_df.collect() for name in row.licenses}
    assert license_names == {
        "All-rights-reserved",
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "GPL-3.0",
        "MIT",
    }
    assert not regex.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_detects_exact_and_edited_notices_at_every_offset(spark):
    rng, texts = random.Random(2), []
    for offset in range(25):
        for template in COMMON_TEMPLATES:
            words = template.text.split()
            if offset % 3 == 2:
                words[rng.randrange(len(words))] = "changed"
            notice = rng.choice([" ", "\n * "]).join(words).upper()
            texts.append(
                f"{generate_text(offset, 0)} {notice}. {generate_text(rng.choice([0, 1, 30]), 1)}"
            )
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (899, generate_text(50_000, 3) + " all rights reserved"),
    ]
    assert_finds_all(find_licenses(create_corpus(spark, rows)), rows)


def test_does_not_report_similar_versions_or_variants(spark):
    cases = {
        "under the GNU General Public License, version 2.": ["GPL-2.0"],
        "CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "CC BY-NC-SA 1.0": [],
        "GNU Affero General Public License, version 1": [],
        "some rights reserved": [],
    }
    result_df = find_licenses(create_corpus(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.licenses for row in result_df.collect()] == list(cases.values())


def test_band_count_is_minimal_for_miss_probability():
    banding = WindowBands(miss_probability=1e-3)
    band_miss_probability = 1 - banding.least_similarity
    assert (
        band_miss_probability**banding.bands
        <= 1e-3
        < band_miss_probability ** (banding.bands - 1)
    )


def test_handles_empty_input_and_unusable_templates(spark):
    assert find_licenses(create_corpus(spark, [])).isEmpty()
    assert (
        find_licenses(
            create_corpus(spark, [(1, "MIT")]), [LicenseTemplate("MIT", "MIT")]
        )
        .first()
        .licenses
        == []
    )


def test_distinguishes_creative_commons_conditions_and_versions(spark):
    # Synthetic license notices.
    cases = {
        "Photo by a reader (CC BY-NC-SA 2.0).": ["CC-BY-NC-SA-2.0"],
        "Shared as CC-BY-NC-ND-4.0": ["CC-BY-NC-ND-4.0"],
        "Text under the Creative Commons Attribution-ShareAlike 3.0 Unported License": [
            "CC-BY-SA-3.0"
        ],
        "Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic": [
            "CC-BY-NC-ND-2.5"
        ],
        "Creative Commons Attribution-NoDerivatives 4.0 International": [
            "CC-BY-ND-4.0"
        ],
        "Maps are CC BY 4.0, and the articles CC BY-SA 3.0.": [
            "CC-BY-4.0",
            "CC-BY-SA-3.0",
        ],
        "An essay on Creative Commons attribution habits, edition 4.0": [],
    }
    result_df = find_licenses(create_corpus(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.licenses for row in result_df.collect()] == list(cases.values())
