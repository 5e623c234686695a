"""Licence detection by matching digests of normalised text.

Case, punctuation, whitespace, list numbers, copyright lines, spelling variants and the copyright
holder's name do not affect the terms, so they are normalised away, similar to the SPDX matching
guidelines. The result is hashed and joined to the digests of known licences. Any other change in
wording prevents a match, and documents are never compared directly with licence texts. The
implementation uses only native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.known_licenses import CATEGORIES, NO_LICENSE, known_licenses
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.session import materialize

# Granularities at which a document is matched, from widest to narrowest.
SCOPES = ("document", "paragraph", "line")
# Maps each spelling variant to its canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}
# Normalised (prefix, suffix) pairs that enclose a copyright holder's name or publisher's address.
HOLDER_NAME_DELIMITERS = (
    ("neitherthenameof", "maybeusedtoendorse"),
    ("softwareisprovidedby", "asisandany"),
    ("innoeventshall", "beliable"),
    ("june1991", "everyoneispermitted"),
    ("february1999", "everyoneispermitted"),
    ("ifnot", "alsoaddinformation"),
)
# Normalised phrases that indicate a licence grant.
GRANT_PHRASES = (
    "herebygrant",
    "permissiontouse",
    "ispermitted",
    "arepermitted",
    "licensedunder",
)
UNKNOWN = "unknown"

_MAX_NAME_LENGTH = 120
_LINE_END = r"\r\n?|[\x85\u2028\u2029]"
_ROW_KEY = ["id_hash", "text_hash"]
_COPYRIGHT = r"(?:copyright\b *(?:\(c\)|©|[\d\[<:]|.*\b(?:19|20)\d\d\b)|©|\(c\) *\d)"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)] "
# Matches any comment markers, then a copyright line (up to "all rights reserved") or a list number.
_LINE_START = rf"(?m)^[^\p{{L}}\p{{N}}\n©]*?(?:{_COPYRIGHT}.*?(?=all rights reserved|$)|{_LIST_NUMBER})"
# Matches a leading title such as "MIT License" and "all rights reserved", if more text follows.
_HEADING = r"\A\n*(?:\w{1,20}license\w{0,10}\n+)?(?:allrightsreserved\n+)?(?=[^\n])"
# Matches a blank line, or the line break after "all rights reserved".
_PARAGRAPH_BREAK = r"\n(?:\n+|(?<=allrightsreserved\n))"


def normalize_lines(text: Column) -> Column:
    """Normalise text to the lowercase letters, digits and line breaks used for matching."""
    text = F.regexp_replace(
        F.regexp_replace(F.lower(text), _LINE_END, "\n"), _LINE_START, ""
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def license_digest(text: Column) -> Column:
    """Return the hex digest of a full licence text, for use in a catalogue's ``digest`` column."""
    return F.lower(F.hex(_digest(_strip_heading(normalize_lines(text)))))


def scan_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Detect licences and return ``doc_id``, ``licenses``, ``category`` and ``scope`` for each row.

    A licence is usually a small part of a document, so each paragraph and line is looked up as well
    as the full text. A multi-paragraph licence matches only if all its paragraphs appear
    consecutively. ``licenses`` holds the sorted matches, ``category`` the most restrictive category
    and ``scope`` the widest matching scope.

    A full-text match takes precedence over all others. "All rights reserved" applies only if no
    licence is granted; if it appears with an unrecognised grant, the category is ``unknown``. Texts
    with no match, including null and empty ones, get an empty ``licenses`` array and a null
    category and scope. Empty input produces empty output.

    ``catalogue_df`` defaults to :func:`~farewatch.llm.known_licenses.known_licenses`. A custom
    catalogue follows that schema and can be any size. Rows with a null licence, or with neither
    text nor digest, are ignored, and unknown categories are treated as the most restrictive. Only
    digests and ids are shuffled.
    """
    catalogue_df = (
        known_licenses(docs_df.sparkSession) if catalogue_df is None else catalogue_df
    )
    known_digests_df = materialize(_known_digests(catalogue_df), "license-digests")

    key_cols = [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]
    normalized_df = with_columns_evaluated_once(
        docs_df.select(*key_cols, "text"), lines=normalize_lines(F.col("text"))
    )
    has_grant = F.replace("lines", F.lit("\n"), F.lit("")).rlike(
        "|".join(GRANT_PHRASES)
    )
    has_rights_reserved = F.col("lines").contains("allrightsreserved")
    normalized_df = normalized_df.withColumn("grants", has_rights_reserved & has_grant)
    segments_by_scope = F.array(
        F.array(_strip_heading(F.col("lines"))),
        F.split("lines", _PARAGRAPH_BREAK),
        F.split("lines", "\n"),
    )
    segments_df = (
        normalized_df.select(
            *_ROW_KEY, "grants", F.posexplode(segments_by_scope).alias("width", "units")
        )
        .select(
            *_ROW_KEY, "grants", "width", F.posexplode("units").alias("place", "unit")
        )
        .filter("unit != ''")
    )
    digests_df = with_columns_evaluated_once(
        segments_df, digest=_digest(F.col("unit"))
    ).drop("unit")
    # Consecutive parts of the same licence occurrence share a start offset.
    start_offset = F.col("place") - F.col("part")
    matches_df = (
        digests_df.join(known_digests_df, "digest")
        .groupBy(
            *_ROW_KEY,
            "grants",
            "width",
            "license",
            "strictness",
            "form",
            "parts",
            start_offset,
        )
        .agg(F.size(F.collect_set("part")).alias("parts_found"))
        .filter("parts_found = parts")
    )
    priority = (
        F.when(F.col("width") == 0, 0)
        .when(F.col("license") != NO_LICENSE, 1)
        .otherwise(2)
    )
    is_unambiguous = ~(F.col("grants") & (F.col("license") == NO_LICENSE))
    category = F.get(
        F.lit(list(CATEGORIES)), F.max(F.when(is_unambiguous, F.col("strictness"))) - 1
    )
    by_priority_df = matches_df.groupBy(*_ROW_KEY, priority.alias("standing")).agg(
        F.min("width").alias("width"),
        F.sort_array(F.collect_set(F.when(is_unambiguous, F.col("license")))).alias(
            "licenses"
        ),
        F.coalesce(category, F.lit(UNKNOWN)).alias("category"),
    )
    best_match_df = by_priority_df.groupBy(*_ROW_KEY).agg(
        F.min(F.struct("standing", "width", "licenses", "category")).alias("found")
    )
    doc_keys_df = docs_df.select("doc_id", *key_cols)
    return doc_keys_df.join(
        materialize(best_match_df, "licenses"), _ROW_KEY, "left"
    ).select(
        "doc_id",
        F.coalesce("found.licenses", F.array()).alias("licenses"),
        "found.category",
        F.get(F.lit(list(SCOPES)), F.col("found.width")).alias("scope"),
    )


def _known_digests(catalogue_df: DataFrame) -> DataFrame:
    """Build the digest lookup table, with one row per ``part`` of each catalogue entry.

    Each text is hashed both whole and by paragraph; ``form`` identifies the segmentation.
    """
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    precomputed_digest = (
        F.unhex("digest")
        if "digest" in catalogue_df.columns
        else F.lit(None).cast("binary")
    )
    entries_df = catalogue_df.filter(F.isnotnull("license")).select(
        "license",
        precomputed_digest.alias("digest"),
        F.when(category_rank > 0, category_rank)
        .otherwise(len(CATEGORIES))
        .cast("int")
        .alias("strictness"),
        F.btrim(_strip_heading(normalize_lines(F.col("text"))), F.lit("\n")).alias(
            "lines"
        ),
    )
    segmentations = F.array(F.array("lines"), F.split("lines", _PARAGRAPH_BREAK))
    segmented_df = entries_df.filter("lines != ''").withColumn(
        "units", F.explode(segmentations)
    )
    parts_df = segmented_df.select(
        "license",
        "strictness",
        F.xxhash64("units").alias("form"),
        F.size("units").alias("parts"),
        F.posexplode("units").alias("part", "unit"),
    )
    precomputed_df = entries_df.dropna(subset="digest").selectExpr(
        "license",
        "strictness",
        "xxhash64(digest) AS form",
        "1 AS parts",
        "0 AS part",
        "digest",
    )
    return (
        parts_df.withColumn("digest", _digest(F.col("unit")))
        .drop("unit")
        .union(precomputed_df)
        .distinct()
    )


def _strip_heading(lines: Column) -> Column:
    return F.regexp_replace(lines, _HEADING, "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of normalised text, ignoring line wrapping and copyright holder names."""

    def strip_holder_name(text: Column, delimiters: Column) -> Column:
        pattern = F.concat(
            delimiters[0], F.lit(f".{{0,{_MAX_NAME_LENGTH}}}?"), delimiters[1]
        )
        stripped = F.regexp_replace(
            text, pattern, F.concat(delimiters[0], delimiters[1])
        )
        return F.when(text.contains(delimiters[1]), stripped).otherwise(text)

    delimiter_pairs = F.array(*[F.lit(list(pair)) for pair in HOLDER_NAME_DELIMITERS])
    unwrapped = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.unhex(
        F.sha2(F.aggregate(delimiter_pairs, unwrapped, strip_holder_name), 256)
    )
