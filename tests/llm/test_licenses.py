"""Test license detection on common text variations. Copyright holders are fictional."""

from __future__ import annotations

import importlib.metadata
import textwrap
import time
from pathlib import Path

import pytest

from farewatch.llm.known_licenses import TEXTS
from farewatch.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import to_sorted_tuples

NO_LICENSE_MATCH = ([], None, None)
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
# Maps Debian's copies of the published license texts to their SPDX identifiers.
SPDX_IDS_BY_FILENAME = {
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    **{name: f"{name}.0" for name in ["GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3"]},
    **{
        name: name
        for name in ["Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "LGPL-2.1"]
    },
    **{name: name for name in ["MPL-1.1", "MPL-2.0"]},
}


def commented(text):
    lines = [
        line for part in text.split("\n\n") for line in [*textwrap.wrap(part, 41), ""]
    ]
    return "/*\r\n" + "".join(f" * {line}\r\n" for line in lines) + " */"


def run_license_scan(spark, texts, catalog_df=None):
    docs_df = with_clashing_columns(documents(spark, list(enumerate(texts))))
    return [
        tuple(row[1:])
        for row in scan_licenses(docs_df, catalog_df).orderBy("doc_id").collect()
    ]


def test_full_text_match_ignores_formatting_spelling_and_copyright_line(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2021 Jo Example\n\n{mit}": "MIT",
        commented(f"© Example Ltd\n\n{mit_variant.upper()}"): "MIT",
        f"Copyright Example, 1999-2004\nAll rights reserved.\n{bsd}": "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("holder", "owner"): "BSD-3-Clause",
        **{commented(text): name for name, text in TEXTS.items()},
    }
    actual = [(names, scope) for names, _, scope in run_license_scan(spark, cases)]
    assert actual == [([name], "document") for name in cases.values()]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_system_licenses_match_as_plain_text_and_as_comments(spark):
    texts = [(SYSTEM_LICENSES_DIR / name).read_text() for name in SPDX_IDS_BY_FILENAME]
    texts += ["# " + text.upper().replace("\n", "\r# ") for text in texts]
    actual = [(names, scope) for names, _, scope in run_license_scan(spark, texts)]
    assert (
        actual == [([name], "document") for name in SPDX_IDS_BY_FILENAME.values()] * 2
    )


def test_installed_package_licenses_are_detected_and_not_proprietary(spark):
    files = {
        (package, file.name): file.read_text()
        for package in (
            "duckdb",
            "hypothesis",
            "numpy",
            "pandas",
            "py4j",
            "pytest",
            "xxhash",
        )
        for file in importlib.metadata.files(package)
        if file.name.startswith("LICENSE") and len(file.parts) <= 3
    }
    results = {
        package: row
        for (package, _), row in zip(files, run_license_scan(spark, files.values()))
    }
    assert results["pytest"] == (["MIT"], "permissive", "document")
    assert results["xxhash"] == (["BSD-2-Clause"], "permissive", "document")
    assert "proprietary" not in {category for _, category, _ in results.values()}


def test_all_rights_reserved_with_unrecognized_grant_is_unknown(spark):
    modified_bsd = TEXTS["BSD-2-Clause"].replace("must retain", "may drop")
    text = f"Copyright 2020 Example\nAll rights reserved.\n\n{modified_bsd}"
    assert run_license_scan(spark, [text])[0][:2] == ([], "unknown")


def test_scans_many_carriage_returns_in_linear_time(spark):
    start = time.monotonic()
    actual = run_license_scan(spark, ["\r" * 1_000_000 + TEXTS["MIT"]])
    assert actual == [(["MIT"], "permissive", "document")]
    assert time.monotonic() - start < 120


def test_detects_embedded_notices_and_reports_most_restrictive_category(spark):
    body = prose(1, 30)
    texts = [
        f"{body}\nRELEASED under the MIT licence\n{body}\nLicensed under CC BY-NC 4.0.",
        f"{body}\n\n{commented(TEXTS['MPL-2.0'])}\n\n{body}",
        f"{body}\nCopyright 2020 Example Inc. All Rights Reserved.",
        f"// SPDX-License-Identifier: GPL-2.0\n{body}",
    ]
    assert run_license_scan(spark, texts) == [
        (["CC-BY-NC-4.0", "MIT"], "non-commercial", "line"),
        (["MPL-2.0"], "copyleft", "paragraph"),
        (["LicenseRef-All-Rights-Reserved"], "proprietary", "line"),
        (["GPL-2.0"], "copyleft", "line"),
    ]


def test_detects_embedded_multi_paragraph_license(spark):
    body = prose(2, 30)
    mit = TEXTS["MIT"]
    bsd = TEXTS["BSD-3-Clause"]
    header = commented(f"Copyright 2020 Example\n\n{mit}")
    grant, condition, disclaimer = mit.split("\n\n")
    texts = [
        f"{header}\n{body}",
        f"{body}\n\nCopyright 2020 Example. All rights reserved.\n{bsd}\n\n{body}",
        f"{mit}\n\n{mit}\n\n{body}\nLicensed under CC BY-NC 4.0.",
        "\n\n".join([grant, condition, body, disclaimer]),
        "\n\n".join([condition, grant, disclaimer]),
    ]
    assert run_license_scan(spark, texts) == [
        (["MIT"], "permissive", "paragraph"),
        (["BSD-3-Clause"], "permissive", "paragraph"),
        (["CC-BY-NC-4.0", "MIT"], "non-commercial", "paragraph"),
        NO_LICENSE_MATCH,
        NO_LICENSE_MATCH,
    ]


def test_modified_terms_mentions_and_edge_cases_do_not_match(spark):
    modified_mit = TEXTS["MIT"].replace("free of charge", "for a fee")
    texts = [
        modified_mit,
        "Not released under the MIT License.",
        "Copyright 2020 Example",
        *EDGE_CASE_TEXTS,
    ]
    assert run_license_scan(spark, texts) == [NO_LICENSE_MATCH] * len(texts)


def test_custom_catalog_with_nulls_and_duplicate_rows(spark):
    rows = [("Own", "secret", "Ask first!")] * 2
    rows += [(None, None, "x"), ("A", None, None), ("B", "", "")]
    catalog_df = spark.createDataFrame(
        rows, "license string, category string, text string"
    )
    docs_df = documents(
        spark, [(None, "ask FIRST"), (None, "ask FIRST"), (None, "x"), (1, "")]
    )
    custom_match = (None, ["Own"], "proprietary", "document")
    expected = [
        custom_match,
        custom_match,
        (None, *NO_LICENSE_MATCH),
        (1, *NO_LICENSE_MATCH),
    ]
    assert to_sorted_tuples(scan_licenses(docs_df, catalog_df)) == sorted(
        expected, key=repr
    )
