import pytest

from vitalake.llm.licenses import Template, scan_licenses, scan_text, words_of


def _matches(markup, text):
    words = words_of(text)
    return Template(markup).matches(words, b" %s " % b" ".join(words))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("x Copyright (c) 2020 A. Author. All rights reserved!", True),
        ("COPYRIGHT all rights\nreserved", True),
        ("copyright one two three four five all rights reserved", False),
        ("copyright c 2020 all right reserved", False),
        ("copyright copyright c all rights reserved", True),
    ],
)
def test_optional_and_replaceable_regions(text, expected):
    assert _matches("Copyright [c] <4> All rights reserved", text) is expected


def test_alternatives():
    markup = "[released | licensed] under the [terms of the] MIT license"
    assert all(_matches(markup, t) for t in ("Licensed under the MIT License", "under the terms of the MIT license"))
    assert not _matches(markup, "under the terms of MIT license")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", (0, 0, None, None, "", "", 0.0)),
        ("a CC-BY b cc by cc by", (8, 3, 1, 6, "cc-by", "cc-by", 0.5)),
        ("Licensed under CC BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1.0)),
        ("Released under the MIT License.", (5, 0, None, None, "", "mit", 1.0)),
        ("GNU General Public License, version 3. All rights reserved", (9, 2, 1, 6, "gpl,reserved", "gpl,reserved", 0.5)),
        ("éall rights reserved", (3, 0, None, None, "", "", 0.0)),
    ],
)
def test_scan(text, expected):
    assert scan_text(text) == expected


def test_odd_rows(spark):
    schema = "text string, doc_id bigint, labels int"
    rows = [(None, None, 1), ("x " * 200_000 + "all rights reserved", 1, 1), ("a", 2, None), ("a", 2, None)]
    got = {(r.doc_id, r.n_words, r.first_word) for r in scan_licenses(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, 0, None), (1, 200_003, 200_000), (2, 1, None)}
    assert scan_licenses(spark.createDataFrame([], schema)).count() == 0
