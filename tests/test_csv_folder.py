"""Test importing CSV files from disk as records and publishing them through the CLI."""

import os
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rollbook.__main__ import main
from rollbook.contract import Contract, NullTokens
from rollbook.jobs.imports import create_tables, import_landing_files, wait_for_reports
from rollbook.sources.csv_folder import list_folder, read_csv_files
from rollbook.sources.csv_splits import read_records, survey
from rollbook.sources.tables import read_table
from tests.support.outputs import (
    to_multiset,
    counted_scans,
    output,
    read_published_files,
)
from tests.support.plain_csv import records, written
from tests.support.tables import CURRENT, HISTORY, REPORT, day

# Falls in the ambiguous hour at the end of daylight saving time in the session time zone.
LONG_AGO = datetime(2020, 11, 1, 9, 30)


def write_file(path, content, modified=LONG_AGO):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    epoch_seconds = modified.replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


@pytest.mark.parametrize("split_bytes", [11, 1 << 25])
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, configure, as_if_large, split_bytes
):
    configure({"spark.rollbook.split_bytes": str(split_bytes)})
    rng = random.Random(8)
    values = ["plain", "", "a,b", "\n", '"\n"', 'one\r\n\n"two",\nthree', '",', "é"]
    edge_case_records = [
        written(rng.choices(values, k=3)) if rng.random() < 0.8 else '5" tall,o\'er"'
        for _ in range(60)
    ]
    contents = {
        "a+b %41: [1].csv": "\n".join(edge_case_records) + "\n",
        "archive/kept/windows.csv": '\ufeff"h\n1",h2\r\n\r\n"x\r\ny",\r\n',
        "cut off.csv": 'a,b\n"x\ny","never\n3,4\n5,""',
    }
    # Fuzz the reader with synthetic malformed content.
    contents |= {
        str(index): "".join(rng.choices('"",,\n\n\r é\ufeff', k=index % 30))
        for index in range(90)
    }
    root = tmp_path / "land ing"
    for path, content in contents.items():
        write_file(root / "1" / path, content)

    csv_files = read_csv_files(list_folder(spark, str(root)), str(root))
    assert to_multiset(csv_files.listing, "network_id", "modified_at", "problem") == {
        (1, LONG_AGO, None): len(contents)
    }
    records_by_path = defaultdict(list)
    for row in csv_files.listing.join(csv_files.records, "file_id").collect():
        records_by_path[row.path].append((row.record_no, row.record_text))
    for path, content in contents.items():
        assert sorted(records_by_path[path]) == list(enumerate(records(content)))
    assert records(contents["a+b %41: [1].csv"]) == edge_case_records
    assert to_multiset(csv_files.first_records) == to_multiset(
        csv_files.records.where("record_no = 0")
    )


def test_small_files_are_batched_for_regex_matching_without_mixing_records(tmp_path):
    splits = []
    for file_id in range(200):
        write_file(tmp_path / str(file_id), text := f'a\n"{file_id}\n"')
        size = len(text)
        splits.append(
            {
                "file_id": file_id,
                "location": str(file_id),
                "size_bytes": size,
                "start": 0,
                "end": size,
            }
        )
    batches = [
        pa.RecordBatch.from_pylist([split | {"first_no": 0} for split in splits])
    ]
    with mock.patch.object(
        pc, "match_substring_regex", wraps=pc.match_substring_regex
    ) as regex_spy:
        split_stats = pa.Table.from_batches(
            survey(tmp_path.as_uri(), 100, batches)
        ).to_pylist()
        actual_records = pa.Table.from_batches(
            read_records(tmp_path.as_uri(), batches)
        ).to_pylist()
    assert [split["outside"]["records"] for split in split_stats] == [2] * 200
    assert [tuple(record.values()) for record in actual_records] == [
        (file_id, *record)
        for file_id in range(200)
        for record in enumerate(["a", f'"{file_id}\n"'])
    ]
    assert regex_spy.call_count < 10


def test_headers_are_read_without_reading_data_rows(spark, tmp_path):
    write_file(tmp_path / "1/report.csv", b'"a\nb",c\r\n1,2\n')
    csv_files = read_csv_files(list_folder(spark, str(tmp_path)), str(tmp_path))
    # Deliberately corrupt the file so that reading past the header would fail.
    write_file(tmp_path / "1/report.csv", b'"a\nb",c\r\n\xff,\xff\n')
    assert csv_files.headers().first().names == ["a\nb", "c"]


@pytest.mark.parametrize("split_bytes", [16, 1 << 25])
def test_import_logs_every_file(spark, tmp_path, configure, split_bytes):
    configure(
        {
            "spark.rollbook.split_bytes": str(split_bytes),
            "spark.rollbook.longest_record_bytes": "100",
        }
    )
    # The malformed files are synthetic.
    files = {
        "1/_underscore.csv": ("a\n1\n", None),
        "1/.hidden/.dot.csv": ("a\n" + "x" * 99 + "\n", None),
        "1/zero bytes.csv": ("", "empty_file"),
        "1/latin-1.csv": (
            b"a\n" + b"fine\n" * 9 + "Peña\n".encode("latin-1"),
            "not_utf8",
        ),
        "1/twice.csv": ("a,a\n", "bad_header"),
        "1/open.csv": ('a\n"1\n2\n', "malformed_record"),
        "1/one long line.csv": ("a\n" + "x" * 100 + "\n", "record_too_long"),
        "1/stray quote.csv": ('a\n"' + "line\n" * 50, "record_too_long"),
        "north/report.csv": ("a\n", "no_network"),
        "loose.csv": ("a\n", "no_network"),
    }
    for location, (content, _) in files.items():
        write_file(tmp_path / "landing" / location, content)
    data_dir = str(tmp_path / "data")
    for expected_count in (8, 0):
        assert (
            import_landing_files(
                spark, data_dir, str(tmp_path / "landing"), day(0)
            ).count()
            == expected_count
        )

    log_df = read_table(spark, data_dir, "import_log")
    assert to_multiset(log_df, "location", "size_bytes", "reason") == Counter(
        (location, len(content), reason)
        for location, (content, reason) in files.items()
    )
    with_records_df = log_df.join(
        read_table(spark, data_dir, "landing_records"), "drop_id", "left_semi"
    )
    assert set(to_multiset(with_records_df, "reason")) == {
        (None,),
        ("bad_header",),
        ("malformed_record",),
    }


def test_import_validates_headers_and_rows_in_one_scan(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    write_file(landing_dir / "1/report.csv", "a,b\n1,2\n\n3\n")
    with counted_scans() as scans:
        import_landing_files(spark, data_dir, str(landing_dir), day(0))
    assert (
        scans["landing_records"] == 2
    ), "for the ids that a stopped import left, and for the check"
    assert to_multiset(
        read_table(spark, data_dir, "import_log"), "row_count", "sound"
    ) == {(2, True): 1}


def test_import_loads_each_stable_file_once(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    create_tables(spark, data_dir, Contract({"a": "a"}), NullTokens())
    write_file(landing_dir / "1/first.csv", "a\n1\n", day(0))
    write_file(landing_dir / "1/hold/from north.csv", "a\n2\n", day(1))

    def run_import(now):
        imported_df = import_landing_files(
            spark, data_dir, str(landing_dir), now, endpoint_pattern=r"from (\w+)"
        )
        return to_multiset(imported_df, "folder", "file_name", "endpoint")

    assert run_import(day(1, seconds=29)) == Counter([("", "first.csv", None)])
    write_file(landing_dir / "1/archive/first.csv", "a\n1\n", day(0))
    assert run_import(day(2)) == Counter([("hold", "from north.csv", "north")])
    assert read_table(spark, data_dir, "landing_records").count() == 4


def test_polling_returns_new_report_or_times_out(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    landing_dir = tmp_path / "landing"
    create_tables(spark, data_dir, Contract({"a": "a"}), NullTokens())
    landing_dir.mkdir()
    with mock.patch(
        "rollbook.jobs.imports.sleep",
        side_effect=lambda _: write_file(landing_dir / "1" / REPORT, "a\n"),
    ) as mock_sleep:
        assert wait_for_reports(spark, data_dir, str(landing_dir)).count() == 1
    mock_sleep.assert_called_once_with(30)

    write_file(landing_dir / "1/unrelated.csv", "a\n")
    with pytest.raises(TimeoutError):
        wait_for_reports(spark, data_dir, str(landing_dir), looks=1)


def test_cli_end_to_end_from_landing_files_to_aligned_history(spark, tmp_path, out_dir):
    write_file(
        tmp_path / "map.csv",
        "raw_name,canonical_name\nApplication_ID,Application_ID\nzip-code,Zip\n",
    )
    write_file(
        tmp_path / "landing/7" / f"stale {REPORT}",
        "Application_ID,zip-code\n",
        day(-400),
    )
    write_file(
        tmp_path / "published/7" / HISTORY.format(2025),
        "Postcode,Fax,Application_ID\n00501,none,9\n",
    )

    def deliver_report(_):
        write_file(
            tmp_path / "landing/7" / REPORT,
            "Application_ID,zip-code\r\n1,02134\r\n2,N/A\r\n",
        )

    def run_cli(*args):
        main([*args, "--data-dir", str(tmp_path / "data")])

    run_cli(
        "init",
        "--column-map",
        str(tmp_path / "map.csv"),
        "--published-dir",
        str(tmp_path / "published"),
    )
    landing_args = ("--landing-dir", str(tmp_path / "landing"))
    run_cli("import", *landing_args, "--wait")
    with mock.patch("rollbook.jobs.imports.sleep", side_effect=deliver_report):
        run_cli(
            "run",
            "--out-dir",
            out_dir,
            "--school-year",
            "2027",
            "--tracker-refresh",
            *landing_args,
        )
    run_cli("run", "--out-dir", out_dir, "--rename", "Postcode", "Zip")
    run_cli("run", "--out-dir", out_dir, "--school-year", "2027", "--align-history")
    run_cli(
        "job",
        "history_file_counts",
        "--out-dir",
        out_dir,
        "--save-to",
        str(tmp_path / "counts"),
    )

    header = "Application_ID,Zip,school_year_4_digit\n"
    assert read_published_files(spark, out_dir) == {
        (7, CURRENT.format(2027)): header + "1,02134,2027\n2,,2027\n",
        (7, HISTORY.format(2025)): header + "9,00501,\n",
    }
    assert output(spark, out_dir, "tracker_source").latest().count() == 2
    assert to_multiset(spark.read.parquet(str(tmp_path / "counts"))) == Counter(
        [(7, 1, 0, 0, 0, 1)]
    )
    with pytest.raises(SystemExit, match="does not take year"):
        run_cli("job", "dispatch_runs", "--year", "2027")
    with pytest.raises(SystemExit, match="needs restore_point, year"):
        run_cli("job", "restore_year_from_archive")
