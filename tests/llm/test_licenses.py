import random
import textwrap
from pathlib import Path

import pytest

from tallyworks.llm import queries
from tallyworks.llm.license_texts import TEXTS
from tallyworks.llm.licenses import load_known_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_execution,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Debian's directory of common license texts, and the SPDX identifier for each file.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def run_license_scan(spark, rows, license_dir=None) -> dict:
    docs = with_conflicting_columns(documents(spark, rows))
    result = scan_licenses(docs, load_known_licenses(spark, license_dir)).collect()
    return {row.doc_id: (row.text_license, row.licenses) for row in result}


def test_full_text_matching_ignores_formatting(spark):
    # The copyright holders are fictional.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    variants = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Example Ltd.\r\n\r\n{mit}": "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 23), " * "): "MIT",
        mit.replace("sublicense", "sub-licence").replace('"AS IS"', "“AS IS”"): "MIT",
        f"© Example\n{bsd.replace('HOLDER OR', 'OWNER OR').replace('2.', '(b)')}": "BSD-3-Clause",
        TEXTS["BSD-2-Clause"]
        .replace("1.", "*")
        .replace(" and use", " & use"): "BSD-2-Clause",
        "Copyright [yyyy] [name]\n"
        + TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        mit.replace("is hereby granted", "is not granted"): None,
        f"{mit} The Software shall be used for good.": None,
        mit[:-200]: None,
    }
    result = run_license_scan(spark, list(variants))
    assert [result[doc_id][0] for doc_id in range(len(variants))] == list(
        variants.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="The system has no licence texts."
)
def test_long_licenses_are_matched_by_digest(spark):
    variants = {}
    for filename, spdx_id in SYSTEM_LICENSES.items():
        text = (SYSTEM_LICENSE_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# ")
        variants |= dict.fromkeys(
            [text, terms, reformatted.replace("\n", "\r\n")], spdx_id
        )
        variants[text.replace(" not ", " ", 1)] = None
    result = run_license_scan(spark, list(variants))
    assert [result[doc_id][0] for doc_id in range(len(variants))] == list(
        variants.values()
    )


def test_detects_notices_and_headers_in_long_document(spark):
    body = generate_text(random.Random(1), 100_000)
    notices = "Licensed under CC BY-SA 4.0.\nSPDX-License-Identifier: ISC"
    text = f"{TEXTS['MPL-2.0']}\n \n{body}\n{notices}"
    mention = "Whether it was released under the MIT License is unknown."
    result = run_license_scan(spark, [text, mention])
    assert result == {0: (None, ["CC-BY-SA-4.0", "ISC", "MPL-2.0"]), 1: (None, [])}


def test_edge_case_rows_are_deduplicated_and_match_no_license(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "Copyright 2020 Example"]),
        (None, "x"),
        (4, "one"),
        (4, "two"),
    ]
    result = scan_licenses(documents(spark, rows), load_known_licenses(spark)).collect()
    assert len(result) == len(set(rows))
    for row in result:
        assert (row.text_license, row.licenses, len(row.digest)) == (None, [], 64)
    assert run_license_scan(spark, []) == {}


def test_loads_custom_licenses_from_directory(spark, tmp_path):
    # This license is fictional.
    (tmp_path / "Example-1.0.txt").write_text("You may do\nas you please.")
    assert (
        run_license_scan(spark, ["YOU MAY DO AS YOU PLEASE!"], str(tmp_path))[0][0]
        == "Example-1.0"
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_notices_in_sample_corpus(spark, sample):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc.doc_id: [
            spdx_id
            for notice, spdx_id in notices.items()
            if notice in doc.text.split("\n")
        ]
        for doc in queries.read_table(spark, sample, "documents").collect()
    }
    result = queries.find_licenses(spark, sample)
    assert dict(result.select("doc_id", "licenses").collect()) == expected
    assert any(expected.values())
    assert_no_python_execution(result)
    assert_no_python_execution(load_known_licenses(spark))
