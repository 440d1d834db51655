"""FolderWatcher returns the same results as a full listing without rescanning unchanged subfolders."""

import os
import random
from itertools import count

import pytest
from filingworks.sources.watch import FolderWatcher
from tests.test_folder_loads import write_landing_file, shares

OLD_EPOCH_SECONDS = 1_600_000_000


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def watch(spark, landing, tmp_path):
    return FolderWatcher.of(spark, str(landing), f"{tmp_path}/watched")


@pytest.fixture
def let_time_pass(landing):
    """Return a function that backdates recently modified folders, using a later mtime on each call."""
    timestamps = count(OLD_EPOCH_SECONDS)

    def backdate_folders():
        mtime = next(timestamps)
        for folder in (landing, *landing.rglob("*/")):
            if folder.stat().st_mtime > mtime:
                os.utime(folder, (mtime, mtime))

    return backdate_folders


def look(watch, prefixes=("",)):
    """Run a scan and return all scanned paths and the pending files' sizes. Odd-sized files count as pending."""
    scanned_paths = []

    def filter_pending(files_df):
        scanned_paths.extend(row.place for row in files_df.collect())
        return files_df.where("length % 2 = 1")

    with watch.look(filter_pending, prefixes) as pending_df:
        return sorted(scanned_paths), dict(
            pending_df.select("place", "length").collect()
        )


def test_scans_only_modified_subfolders_and_pending_files(
    watch, landing, let_time_pass
):
    initial_paths = sorted(
        f"{year}/{day:02}/{name}"
        for year in (2024, 2025)
        for day in range(20)
        for name in "abcde"
    )
    for rel_path in initial_paths:
        write_landing_file(
            landing, rel_path, b"1" if rel_path == "2024/03/c" else b"", 0
        )
    let_time_pass()
    assert look(watch) == (initial_paths, {"2024/03/c": 1})
    assert (
        look(watch) == (["2024/03/c"], {"2024/03/c": 1})
        and watch.watched.manifest.version == 1
    )

    write_landing_file(landing, "2024/03/c", b"12", 1)
    write_landing_file(landing, "2024/11/late", b"123", -5)
    write_landing_file(landing, "2026/01/new", b"1", 2)
    let_time_pass()
    late_file_siblings = [f"2024/11/{name}" for name in "abcde"]
    new_files = {"2024/11/late": 3, "2026/01/new": 1}
    assert look(watch) == (["2024/03/c", *late_file_siblings, *new_files], new_files)
    assert look(watch) == (list(new_files), new_files)


def test_rescans_recently_modified_folder_even_if_mtime_is_unchanged(watch, landing):
    write_landing_file(landing, "today/a", b"", 0)
    assert look(watch) == (["today/a"], {})
    original_stat = (landing / "today").stat()
    write_landing_file(landing, "today/b", b"1", 0)
    os.utime(
        landing / "today", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert look(watch)[1] == {"today/b": 1}


def test_matches_full_listing_with_random_changes_and_prefix_filters(
    watch, landing, let_time_pass
):
    rng, names = random.Random(3), map(str, count())
    for prefixes in (["a/b", "c"], [""], ["a/"], [""], [""]):
        for _ in range(8):
            folders = rng.choices("abc", k=rng.randrange(4))
            write_landing_file(
                landing, "/".join([*folders, next(names)]), b"1" * rng.randrange(4), 0
            )
        pending_files = sorted(
            path
            for path in landing.rglob("*")
            if path.is_file() and path.stat().st_size % 2
        )
        file_to_rewrite, file_to_delete = rng.sample(pending_files, 2)
        file_to_rewrite.write_bytes(b"1" * rng.randrange(5, 9))
        file_to_delete.unlink()
        folder_to_rename = rng.choice(sorted(landing.rglob("*/")))
        folder_to_rename.rename(
            folder_to_rename.with_name(folder_to_rename.name + next(names))
        )
        let_time_pass()

        full_listing = {
            str(path.relative_to(landing)): path.stat().st_size
            for path in landing.rglob("*")
            if path.is_file()
        }
        expected = {
            rel_path: size
            for rel_path, size in full_listing.items()
            if size % 2 and rel_path.startswith(tuple(prefixes))
        }
        assert look(watch, prefixes)[1] == expected


def test_failed_scan_does_not_commit_state(watch, landing, let_time_pass):
    write_landing_file(landing, "old/a", b"", 0)
    let_time_pass()
    with pytest.raises(RuntimeError, match="power cut"), watch.look(
        lambda files_df: files_df
    ):
        raise RuntimeError("power cut")
    assert look(watch)[0] == ["old/a"]


def test_store_without_folder_mtimes_falls_back_to_full_listing(
    watch, landing, let_time_pass, monkeypatch
):
    monkeypatch.setattr("filingworks.sources.watch._STORES_WITH_FOLDER_TIMES", ())
    write_landing_file(landing, "old/a", b"", 0)
    let_time_pass()
    assert look(watch) == look(watch) == (["old/a"], {}) and not watch.watched.exists()


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        look(FolderWatcher.of(spark, f"{tmp_path}/absent", f"{tmp_path}/watched"))
