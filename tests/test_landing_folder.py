"""Tests for listing and reading a landing folder, using synthetic I/O errors and corrupt files."""

from __future__ import annotations

import os
from datetime import datetime
from types import SimpleNamespace

import pytest
from farewatch.audits.landing import report_empty_snapshots
from farewatch.sources.landing_folder import LandingFolder, open_file_system
from tests.support import to_sorted_tuples

FILE_CONTENTS = {"a": "{}", "denied": "{}", "gone": "{}", "empty": "", "cut": "{"}
NOON_EPOCH_SECONDS = 1_709_294_400


@pytest.fixture
def root(tmp_path):
    """Create a landing folder with five snapshots for one route and one for another."""
    files = {
        f"AAA-ZZZ/2024-03-01/{name}.json": body for name, body in FILE_CONTENTS.items()
    }
    for key, body in {
        **files,
        "locked/2024-03-01/b.json": "{}",
        "_hidden/c.json": "",
    }.items():
        path = tmp_path / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (NOON_EPOCH_SECONDS, NOON_EPOCH_SECONDS))
    return tmp_path / "landing"


def make_instrumented_folder(spark, root, *denied_substrings):
    """Return a folder that denies matching paths, and a function listing the files it tried to open."""
    log_path = root.parent / "opened.log"
    log_path.write_text("")

    def open_instrumented_fs(uri):
        fs, base_path = open_file_system(uri)

        def check_access(path):
            if any(
                substring in path.removeprefix(base_path)
                for substring in denied_substrings
            ):
                raise PermissionError(f"Access denied: {path}")

        def get_file_info(selector):
            check_access(selector.base_dir)
            return fs.get_file_info(selector)

        def open_input_stream(path, compression):
            with log_path.open("a") as log_file:
                log_file.write(path.rpartition("/")[2] + "\n")
            check_access(path)
            return fs.open_input_stream(path, compression)

        instrumented_fs = SimpleNamespace(
            get_file_info=get_file_info, open_input_stream=open_input_stream
        )
        return instrumented_fs, base_path

    return LandingFolder(spark, str(root), open_instrumented_fs), lambda: sorted(
        log_path.read_text().split()
    )


def index_by_file_stem(df, column):
    pairs = to_sorted_tuples(df, "object_key", column)
    return {key.rpartition("/")[2].removesuffix(".json"): value for key, value in pairs}


def test_manifest_reports_sizes_and_mtimes_without_opening_files(spark, root):
    folder, get_opened_files = make_instrumented_folder(spark, root)
    manifest_df = folder.manifest()
    assert index_by_file_stem(manifest_df, "size_bytes") == {
        "b": 2,
        **{n: len(b) for n, b in FILE_CONTENTS.items()},
    }
    assert (
        to_sorted_tuples(manifest_df, "modified_at")
        == [(datetime(2024, 3, 1, 12),)] * 6
    )
    assert get_opened_files() == []
    with pytest.raises(OSError, match="Cannot list"):
        LandingFolder(spark, str(root / "missing")).manifest()


def test_non_utf8_path_is_reported_without_blocking_other_files(spark, root):
    (root / "AAA-ZZZ/2024-03-01" / os.fsdecode(b"caf\xe9.json")).write_text("{}")
    (root / os.fsdecode(b"Z\xfcrich")).mkdir()
    read_errors = index_by_file_stem(
        LandingFolder(spark, str(root)).read(), "read_fault"
    )
    expected_errors = dict.fromkeys([r"caf\xe9", r"Z\xfcrich"], "read_error")
    assert read_errors == dict.fromkeys([*FILE_CONTENTS, "b"]) | expected_errors
