"""Tests for license notice detection. Misspellings in the test notices are intentional."""

import random
from importlib.resources import files

import pytest

from framelake.llm.licenses import NOTICES, LicenseScanner
from framelake.llm.queries import license_notices
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

BASE_SQL = (files("framelake.llm") / "sql/exact_license_phrases.sql").read_text()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_exact_phrases_match_sql(spark, data_dir, tmp_path):
    texts = [
        "CC-BY cc_by, cc\nby",
        "écc by ALL\tRights--reserved",
        "cc bye general public license",
    ]
    make_documents_df(spark, EDGE_CASE_TEXTS + texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        notices_df = license_notices(spark, input_dir)
        assert_matches_sql(
            notices_df.drop("labels", "score", "spans"), BASE_SQL, input_dir
        )
        for row in notices_df.collect():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert 0.8 < row.score <= 1 if row.labels else row.score == 0


@pytest.mark.parametrize(
    ("notice", "allowed"), [("mozilla public license", 2), (generate_text(4), 3)]
)
def test_seeded_search_matches_brute_force_search(notice, allowed):
    scanner = LicenseScanner({notice: "label"})
    rng = random.Random(7)
    for _ in range(400):
        chars = list(notice)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", " ", "e"])
        words = ["a", *"".join(chars).split(), "e", "end"]
        ngrams = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        min_distance = min(edit_distance(" ".join(ngram), notice) for ngram in ngrams)
        distances = [edits for *_, edits in scanner.scan(" ".join(words))["spans"]]
        assert distances == ([min_distance] if min_distance <= allowed else []), words


@pytest.mark.parametrize("name", ["MIT", "BSD", "Apache"])
def test_short_notice_allows_one_edit_in_generic_word_but_requires_exact_name(name):
    scanner, word = LicenseScanner(), "License"
    splits = [
        (word[:i], word[i + deleted :])
        for i in range(len(word) + 1)
        for deleted in (0, 1)
    ]
    for spelling in {
        head + char + tail for head, tail in splits for char in ("", "c", "d")
    } - {word}:
        notice = f"{name} {spelling}"
        result = scanner.scan(f"See: {notice} 2.0")
        assert result["spans"] == [(5, 5 + len(notice), name.lower(), 1)], notice
        assert result["labels"] == [name.lower()]
        assert result["score"] == pytest.approx(1 - 1 / len(f"{name} {word}"))
    negatives = [
        f"{name[:-1]}x License",
        f"{name}x License",
        f"x{name} Licence",
        f"{name} Lisence",
    ]
    assert not any(scanner.scan(text)["labels"] for text in negatives)
    assert LicenseScanner(max_edits=0).scan(f"{name} Licence")["labels"] == []


def test_span_offsets_refer_to_original_text_in_long_documents():
    text = f"é😀  All Rigths\n  Reserved! {generate_text(200_000)} (Under the Apache Licence)"
    result = LicenseScanner().scan(text)
    assert [
        (text[start:end], label, edits) for start, end, label, edits in result["spans"]
    ] == [
        ("All Rigths\n  Reserved", "reserved", 2),
        ("Under the Apache Licence", "apache", 1),
    ]
    assert (result["n_base"], result["labels"]) == (0, ["apache", "reserved"])
    assert result["score"] == pytest.approx(1 - 1 / 24)


def test_known_notices_do_not_fuzzy_match_each_other():
    scanner = LicenseScanner()
    for notice, label in NOTICES.items():
        spans = scanner.scan(f"So: {notice.title()}.")["spans"]
        assert label in [span[2] for span in spans] and {span[3] for span in spans} == {
            0
        }
    assert scanner.scan("submit license forms under the isc license")["labels"] == []
    assert LicenseScanner({}).scan("CC BY")["labels"] == ["cc-by"]
