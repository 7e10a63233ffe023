"""Test license detection on injected license texts, and its components against brute force."""

import random
import re
import textwrap
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from answerpace.llm import queries
from answerpace.llm.alignment import MATCH_SCORE, EDIT_PENALTY, align_in_band
from answerpace.llm.license_templates import TEMPLATES, Template
from answerpace.llm.licenses import TemplateIndex, find_licenses
from answerpace.llm.winnowing import GUARANTEE_THRESHOLD, NormalizedTexts
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
    read_stored_rows,
)

WORDS = st.text("abc", max_size=14)
NOTICES = {
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES, 0.8)


def brute_force_matches(text):
    """Return a list with the best template match, if any, using full (unbanded) alignment."""
    words = re.findall(r"\w+", text.lower())
    matches = []
    for template in TEMPLATES:
        template_words = re.findall(r"\w+", template.text.lower())
        keywords = set(re.findall(r"\w+", template.key_words.lower()))
        if keywords <= set(words) and len(words) / len(template_words) >= 0.8:
            score, pairs = align_in_band(
                template_words, words, range(-len(template_words), len(words))
            )
            if (
                keywords <= {template_words[pos] for pos, _ in pairs}
                and len(pairs) / len(template_words) >= 0.8
            ):
                matches.append(
                    (score, len(pairs) / len(template_words), template.license)
                )
    return [max(matches, key=lambda match: match[:2])] if matches else []


def assert_matches_brute_force(index, texts):
    for text, matches in zip(texts, index.scan(texts)):
        assert [
            (match.score, match.coverage, match.license) for match in matches
        ] == brute_force_matches(text)


def test_query_matches_substring_search(spark, corpus):
    expected = [
        (doc_id, license_id, *match.span(), 1.0)
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
        for notice, license_id in NOTICES.items()
        for match in re.finditer(re.escape(notice), text or "")
    ]
    result = queries.license_matches(spark, corpus)
    exact_matches_df = result.filter("coverage = 1 AND score = 2 * matched_words")
    assert_same_rows(
        rows(exact_matches_df, "doc_id", "license", "start", "end", "coverage"),
        expected,
    )
    assert "Exchange" not in get_physical_plan(result)


def test_distinguishes_similar_templates_after_rewrapping(index):
    rng = random.Random(0)
    for template in TEMPLATES:
        rewrapped = "\n * ".join(
            textwrap.wrap(" ".join(template.text.upper().split()), 50)
        )
        prefix = f"😀 {generate_prose(rng, 40)}\n"
        ((match,),) = index.scan([f"{prefix}{rewrapped}\n{generate_prose(rng, 40)}"])
        assert (match.license, match.template, match.coverage) == (*template[:2], 1.0)
        assert (match.start, match.end) == (
            len(prefix),
            len(prefix + rewrapped.rstrip("./")),
        )


def test_detects_edited_licenses_with_correct_coverage(index):
    rng = random.Random(1)
    words = re.findall(r"\w+", TEMPLATES[0].text)
    for _ in range(100):
        edits = {
            pos: rng.choice(["", "xq", "xq zj"])
            for pos in rng.sample(range(5, 155), 25)
        }
        edited = " ".join(edits.get(pos, word) for pos, word in enumerate(words))
        ((match,),) = index.scan(
            [f"{generate_prose(rng, 30)} {edited} {generate_prose(rng, 30)}"]
        )
        assert (match.license, match.matched_words) == ("MIT", len(words) - 25)


def test_ignores_fragments_and_unknown_licenses(index):
    texts = [
        TEMPLATES[0].text[:500],
        "Released under the Foo License.",
        "Licensed under the GNU General Public License, version 7.",
        "All rights",
        "reserved",
    ]
    assert index.scan(texts) == [[]] * len(texts)


def test_reports_every_occurrence_regardless_of_position(spark):
    long_text = edge_case_rows()[-1][1] + "\nReleased under the MIT License."
    licensed_rows = [
        (1, "All rights reserved. " * 500),
        (None, long_text),
        (None, long_text),
    ]
    matches = rows(
        find_licenses(documents(spark, edge_case_rows() + licensed_rows)),
        "doc_id",
        "license",
    )
    assert Counter(matches) == {
        (1, "LicenseRef-All-Rights-Reserved"): 500,
        (None, "MIT"): 2,
    }


@pytest.mark.parametrize(
    "numbers", [[0], [1], [2], [3], [4], [0, 0, 1, 2, 3, 2, 4, 5, 6, 7, 8]]
)
def test_reports_consecutive_full_licenses_separately(index, numbers):
    # The notices file and its copyright holders are synthetic.
    text, expected = "", []
    for i in range(20):
        template = TEMPLATES[numbers[i % len(numbers)]]
        text += f"\n\nCopyright (c) {2000 + i} Holder {i}\n\n"
        start = len(text)
        text = text + template.text.strip()
        expected.append((template.license, start, len(text.rstrip("./")), 1.0))
    (matches,) = index.scan([text])
    assert [
        (match.license, match.start, match.end, match.coverage) for match in matches
    ] == expected


def test_detects_consecutive_edited_licenses_mixed_with_fragments(index):
    # The edits to the license texts are synthetic.
    rng = random.Random(3)
    words = re.findall(r"\w+", TEMPLATES[0].text)
    parts = []
    expected = []
    for _ in range(40):
        positions = rng.sample(range(5, 155), rng.randrange(25))
        edits = {pos: rng.choice(["", "xq", "xq zj"]) for pos in positions}
        parts += [edits.get(pos, word) for pos, word in enumerate(words)]
        parts += words[: rng.choice([0, 0, 90])]
        expected.append(("MIT", len(words) - len(edits)))
    (matches,) = index.scan([" ".join(parts)])
    assert [(match.license, match.matched_words) for match in matches] == expected


def test_detects_short_notice_with_inserted_word(index):
    ((match,),) = index.scan(["This work is released under the CC BY 4.0 license."])
    assert match == ("CC-BY-4.0", "notice", 13, 41, 6, 1.0, 11)


def test_notices_with_one_edit_match_brute_force(index):
    # The edits to the notices are synthetic.
    notices = [
        re.findall(r"\w+", template.text)
        for template in TEMPLATES
        if template.name == "notice"
    ]
    texts = [
        " ".join(["It is", *words[:pos], edit, *words[pos + 1 :], "today"])
        for words in notices
        for pos, word in enumerate(words)
        for edit in ("", "xq", f"a {word}")
    ]
    assert_matches_brute_force(index, texts)


def test_detects_short_templates_with_filler_between_all_words(index):
    # The edits to the notices and headers are synthetic.
    tokenized_templates = [re.findall(r"\w+", template.text) for template in TEMPLATES]
    texts = [" xq ".join(words) for words in tokenized_templates if len(words) <= 100]
    assert_matches_brute_force(index, texts)


def test_detects_full_license_with_inserted_paragraph(index):
    # The inserted words are synthetic.
    words = re.findall(r"\w+", TEMPLATES[1].text)
    ((match,),) = index.scan([" ".join([*words[:56], *["filler"] * 40, *words[56:]])])
    assert (match.license, match.coverage) == ("ISC", 1.0)


def test_accepts_non_latin_templates_and_rejects_short_templates():
    index = TemplateIndex(
        [Template("own", "notice", "Все права защищены законом")], 0.7
    )
    ((match,),) = index.scan(["© ВСЕ ПРАВА ЗАЩИЩЕНЫ."])
    assert (match.start, match.end, match.coverage) == (2, 20, 0.75)
    with pytest.raises(ValueError, match="at least"):
        TemplateIndex([Template("own", "notice", "MIT")], 0.8)


def test_shared_substring_at_guarantee_threshold_yields_shared_fingerprint():
    rng = random.Random(2)

    def generate_letters(count):
        return "".join(rng.choices("abcdefgh", k=count))

    for _ in range(300):
        shared = generate_letters(GUARANTEE_THRESHOLD)
        texts = [
            generate_letters(rng.randrange(20))
            + shared
            + generate_letters(rng.randrange(20))
            for _ in range(2)
        ]
        normalized = NormalizedTexts(texts)
        positions, hashes = normalized.fingerprints()
        text_indices = normalized.text_at(positions)
        assert set(hashes[text_indices == 0]) & set(hashes[text_indices == 1])
        assert list(hashes[text_indices == 1]) == list(
            NormalizedTexts(texts[1:]).fingerprints()[1]
        )


@settings(max_examples=300, deadline=None, database=None)
@given(WORDS, WORDS, st.integers(-9, 9), st.integers(1, 24))
def test_banded_alignment_matches_full_dp_table(template, text, band_start, width):
    band = range(band_start, band_start + width)
    scores = Counter()
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            diagonal_score = scores[i - 1, j - 1] + (
                MATCH_SCORE if word == template_word else -EDIT_PENALTY
            )
            best_score = max(
                0,
                diagonal_score,
                scores[i - 1, j] - EDIT_PENALTY,
                scores[i, j - 1] - EDIT_PENALTY,
            )
            scores[i, j] = best_score if j - i in band else 0
    score, matches = align_in_band(template, text, band)
    assert score == max(scores.values(), default=0) <= MATCH_SCORE * len(matches)
    assert all(template[i] == text[j] and j - i in band for i, j in matches)
