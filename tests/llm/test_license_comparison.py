"""Test the license scan against brute-force text comparison. Copyright holders are fictional."""

from __future__ import annotations

import random
import re

from farewatch.llm.known_licenses import CATEGORIES, NO_LICENSE, TEXTS, known_licenses
from farewatch.llm.licenses import GRANT_PHRASES, SCOPES, SPELLING_VARIANTS, UNKNOWN
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.llm.test_licenses import NO_LICENSE_MATCH, commented, run_license_scan

ALL_RIGHTS_RESERVED = "allrightsreserved"
IGNORED_PREFIX_PATTERN = (
    r"^\W*?(copyright.*\d{4}.*?(?=all rights reserved|$)|(\d\d?|[a-z])[.)] )"
)


def normalize_lines(text):
    for line in re.split("\r\n|[\r\n]", (text or "").lower()):
        line = re.sub(IGNORED_PREFIX_PATTERN, "", line)
        for variant, canonical in SPELLING_VARIANTS.items():
            line = line.replace(variant, canonical)
        yield "".join(filter(str.isalnum, line))


def split_text_segments(text):
    """Return normalized segments at each scope: document (without heading), paragraph and line."""
    lines = list(normalize_lines(text))
    paragraphs = [""]
    for line in lines:
        paragraphs[-1] += line
        if not line or line.endswith(ALL_RIGHTS_RESERVED):
            paragraphs.append("")
    body = list(filter(None, lines))
    for heading_pattern in (r"\w{1,20}license\w{0,10}", ALL_RIGHTS_RESERVED):
        if len(body) > 1 and re.fullmatch(heading_pattern, body[0]):
            del body[0]
    return ["".join(body)], list(filter(None, paragraphs)), lines


def compared(text, catalog):
    matches = []
    segments_by_scope = split_text_segments(text)
    for scope_idx, segments in enumerate(segments_by_scope):
        joined = f"|{'|'.join(segments)}|"
        for name, category, patterns in catalog:
            if any(f"|{'|'.join(pattern)}|" in joined for pattern in patterns):
                matches.append(
                    (scope_idx and 1 + (name == NO_LICENSE), scope_idx, name, category)
                )
    if not matches:
        return NO_LICENSE_MATCH
    best_rank, scope_idx, *_ = min(matches)
    has_grant = any(grant in "".join(segments_by_scope[-1]) for grant in GRANT_PHRASES)
    licenses = {
        name: category
        for rank, _, name, category in matches
        if rank == best_rank and not (has_grant and name == NO_LICENSE)
    }
    return (
        sorted(licenses),
        max(licenses.values(), key=CATEGORIES.index, default=UNKNOWN),
        SCOPES[scope_idx],
    )


def test_digest_join_matches_brute_force_comparison(spark):
    rows = known_licenses(spark).dropna(subset="text").collect()
    rng = random.Random(0)
    text_pools = [
        list(TEXTS.values()),
        [text.replace(" the ", " no ") for text in TEXTS.values()],
        [row.text for row in rows],
        ["Copyright 2020 Example", "Copyright 1999 Example Ltd. All rights reserved."],
        [prose(n, 12) for n in range(5)],
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(300):
        fragments = [
            rng.choice(pool) for pool in rng.choices(text_pools, k=rng.randint(1, 4))
        ]
        formatter = rng.choice([str, str.upper, commented])
        texts.append(formatter(rng.choice(["\n", "\n\n", "\n\n\n"]).join(fragments)))

    catalog = [
        (row.license, row.category, split_text_segments(row.text)[:2]) for row in rows
    ]
    expected = [compared(text, catalog) for text in texts]
    assert run_license_scan(spark, texts) == expected
    assert {scope for *_, scope in expected} == {*SCOPES, None}
    assert {category for _, category, _ in expected} == {*CATEGORIES, UNKNOWN, None}
