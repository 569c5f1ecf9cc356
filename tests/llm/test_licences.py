import math
from functools import cache
from importlib.metadata import files as installed_files
from pathlib import Path
from random import Random

import pytest

from marketlens.llm import licences
from marketlens.llm.licence_templates import NOTICES, ALL_RIGHTS_RESERVED, TEMPLATES
from marketlens.llm.licences import Catalogue, scan_licences
from tests.llm.support import collect_by_id, frame

FILES_DDL = "doc_id bigint, path string, text string"
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
# Synthetic files containing the standard licence notices.
MIT_FILE = f"Copyright (c) 2020 Somebody\n\n{NOTICES['MIT'][0]}\n\nThe above copyright notice shall be included."
BSD_FILE = f"Copyright 1999 Somebody.\nAll rights reserved.\n\n{NOTICES['BSD-3-Clause'][0].replace('. ', '.\n\n')}"
GPL_HEADER = """#!/bin/sh
# This tool is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software
# Foundation, either version 3 of the License, or (at your option) any later version.
echo hello
"""


def test_file_uses_own_notice_or_inherits_nearest_licence_file(spark):
    files = [
        (1, "repo/LICENSE", MIT_FILE),
        (2, "repo/src/deep/main.py", "print(1)"),
        (3, "repo/vendor/COPYING.txt", BSD_FILE),
        (4, "/repo//vendor/./lib/a.c", None),
        (5, "repo/vendor/tool.sh", GPL_HEADER),
        (6, "repo/vendored/b.c", ""),
        (7, "repo/src/LICENSE.md", "Ask us about a license."),
        (8, "repo/src/license.py", "# SPDX-License-Identifier: Apache-2.0"),
        (
            9,
            "other/readme",
            "Das ist mit. Mit. My driving licence is from 2.0 years ago, by and by.",
        ),
        (
            10,
            "other/long",
            "filler line\n# comment\n" * 30_000
            + "# a\n" * 20_000
            + "Licenced under CC BY-NC 4.0.",
        ),
        (11, None, "(c) Somebody. All rights reserved."),
        (12, None, "nothing"),
        (13, "", "nothing"),
        (15, "dual/LICENSE-MIT", "MIT License"),
        (14, "dual/LICENSE-ISC", "ISC License"),
        (16, "dual/code", "x"),
    ]
    result_df = scan_licences(
        frame(spark, [*files, files[1], (None, "other/LICENSE", MIT_FILE)], FILES_DDL)
    )
    assert collect_by_id(result_df, "licence", "found_in", "inherited") == {
        1: ("MIT", 1, False),
        2: ("MIT", 1, True),
        3: ("BSD-3-Clause", 3, False),
        4: ("BSD-3-Clause", 3, True),
        5: ("GPL-3.0", 5, False),
        6: ("MIT", 1, True),
        7: ("MIT", 1, True),
        8: ("Apache-2.0", 8, False),
        9: (None, None, False),
        10: ("CC-BY-NC-4.0", 10, False),
        11: (ALL_RIGHTS_RESERVED, 11, False),
        12: (None, None, False),
        13: (None, None, False),
        14: ("ISC", 14, False),
        15: ("MIT", 15, False),
        16: ("ISC", 14, True),
    }


def test_scores_match_brute_force_cosine_similarity(spark):
    rng, catalogue, texts = Random(0), Catalogue(), []
    for template in sum(TEMPLATES.values(), ()):
        words = template.replace(". ", " ").split()
        texts += [
            " ".join(word if rng.random() < keep_prob else "noise" for word in words)
            for keep_prob in (0.7, 0.9)
        ]

    tokenized_templates = [
        licences._tokenize(text)
        for _, variants in sorted(TEMPLATES.items())
        for text in variants
    ]

    @cache
    def compute_unit_tfidf(words: tuple) -> dict[str, float]:
        terms = licences._count_terms(" ".join(words))
        weights = {
            term: (1 + math.log(count)) * catalogue.idf(term)
            for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def cosine_similarity(words: tuple, vector: dict) -> float:
        return round(
            sum(
                weight * vector.get(term, 0)
                for term, weight in compute_unit_tfidf(words).items()
            ),
            9,
        )

    def extract_numbers(words) -> set[float]:
        return {float(word) for word in words if word[0].isdigit()}

    def compute_expected_score(text: str) -> float | None:
        words = tuple(licences._tokenize(text))
        matches = []
        passages = {words}
        for template_words, (_, vector) in zip(tokenized_templates, catalogue.vectors):
            windows = (
                words[i : i + len(template_words)]
                for i in range(max(1, len(words) - len(template_words) + 1))
            )
            candidates = [
                window
                for window in windows
                if cosine_similarity(window, vector) >= catalogue.cosine
            ]
            candidates = [
                window
                for window in candidates
                if extract_numbers(window) >= extract_numbers(template_words)
            ]
            passages.add(
                max(
                    candidates,
                    key=lambda window: cosine_similarity(window, vector),
                    default=words,
                )
            )
        for passage in passages:
            licence, vector = max(
                catalogue.vectors,
                key=lambda entry: cosine_similarity(passage, entry[1]),
            )
            if (score := cosine_similarity(passage, vector)) >= catalogue.cosine:
                matches.append(
                    (
                        licence != ALL_RIGHTS_RESERVED,
                        len(vector.keys() & compute_unit_tfidf(passage)),
                        score,
                    )
                )
        return pytest.approx(max(matches)[2]) if matches else None

    actual = collect_by_id(
        scan_licences(
            frame(spark, [(i, None, text) for i, text in enumerate(texts)], FILES_DDL)
        ),
        "score",
    )
    assert (
        actual == dict(enumerate(map(compute_expected_score, texts)))
        and 30 < list(actual.values()).count(None) < 150
    )


def test_anchors_exclude_short_words():
    assert [
        anchor
        for anchor in Catalogue().anchors
        if anchor.isalpha() and len(anchor) < licences.LONG_WORD_LENGTH
    ] == []


def detect_file_licences(spark, texts, filename: str) -> list[tuple]:
    files = [
        (doc_id, f"repo{doc_id}/{filename}", text) for doc_id, text in enumerate(texts)
    ]
    return [
        result
        for _, result in sorted(
            collect_by_id(
                scan_licences(frame(spark, files, FILES_DDL)), "licence", "score"
            ).items()
        )
    ]


def test_detects_notice_embedded_in_other_text(spark):
    # Common notice wordings, with placeholder copyright holders.
    expected = {
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "/**\n * Copyright (c) Somebody. All rights reserved.\n *\n * This source code is licensed under the MIT "
        "license found in the\n * LICENSE file in the root directory of this source tree.\n */\nlet a = 1;": "MIT",
        "License: MIT": "MIT",
        "Name: thing\nLicense: BSD-3-Clause\nAuthor: Somebody": "BSD-3-Clause",
        "Thing is open source and available under the Apache 2.0 license, like its plugins.": "Apache-2.0",
        "This project is licensed under the GNU General Public License v3.0 - see COPYING.": "GPL-3.0",
        "The tools are released under the GNU General Public License, version 3.0, as is the manual.": "GPL-3.0",
        "You may share it under the GNU Lesser General Public\nLicense, version 3, if you wish.": "LGPL-3.0",
        "The photographs on this page are by Somebody and come under CC BY-SA 4.0 unless noted.": "CC-BY-SA-4.0",
        "The photographs on this page are by Somebody and are licensed under the CC BY-SA 2.5 terms.": None,
        "Somebody studied at MIT and holds a license to practise law.": None,
    }
    assert (
        dict(
            zip(
                expected,
                (
                    licence
                    for licence, _ in detect_file_licences(spark, expected, "README")
                ),
            )
        )
        == expected
    )


def test_detects_licences_of_installed_packages(spark):
    expected = {"pytest": "MIT", "py4j": "BSD-3-Clause", "hypothesis": "MPL-2.0"}
    paths = (
        next(path for path in installed_files(name) if path.name.startswith("LICENSE"))
        for name in expected
    )
    actual = detect_file_licences(
        spark, [path.read_text() for path in paths], "LICENSE"
    )
    assert [licence for licence, _ in actual] == list(expected.values())


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence files of a Debian system"
)
def test_full_licence_text_is_not_misclassified_as_a_cited_licence(spark):
    expected = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    expected |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    actual = detect_file_licences(
        spark, [(SYSTEM_LICENCES / name).read_text() for name in expected], "COPYING"
    )
    assert [licence for licence, _ in actual] == list(expected.values())
