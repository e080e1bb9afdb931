import logging
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

import rollbook
from rollbook.contract import Contract
from rollbook.operators.drift import detect_one_sided_drift
from tests.support.outputs import to_multiset, read_folder_text, output
from tests.support.tables import day


def test_rotation_expires_and_lists_files_strictly_older_than_cutoff(
    spark, tables, tmp_path, out_dir
):
    expired_id = tables.drop(modified=day(0, microseconds=-1))
    archived_id = tables.drop(modified=day(0))
    untouched_id = tables.drop(folder="archive/kept", modified=day(-99))
    result = rollbook.rotate_landing_area(
        spark, tables.write(tmp_path), out_dir, now=day(7), archive_days=7
    )

    assert to_multiset(result, "drop_id", "action") == Counter(
        [
            (expired_id, "expired"),
            (archived_id, "archived"),
            (untouched_id, "untouched"),
        ]
    )
    rotation = output(spark, out_dir, "landing_rotation")
    assert to_multiset(rotation.latest("expired"), "drop_id", "folder") == Counter(
        [(expired_id, "")]
    )
    assert to_multiset(
        rotation.latest("listing"), "drop_id", "folder", "modified_at"
    ) == Counter(
        [(archived_id, "archive", day(0)), (untouched_id, "archive/kept", day(-99))]
    )


def test_subsequent_jobs_use_rotated_file_locations(spark, tables, tmp_path, out_dir):
    def rotate(now):
        return to_multiset(
            rollbook.rotate_landing_area(
                spark, tables.write(tmp_path), out_dir, now=now
            ),
            "drop_id",
            "action",
        )

    expired_id = tables.drop(modified=day(-70))
    stale_id = tables.drop(modified=day(5))
    assert rotate(day(6)) == Counter([(expired_id, "expired"), (stale_id, "archived")])
    new_drop_id = tables.drop(modified=day(4))
    assert (
        rollbook.latest_settled_drop(spark, tables.write(tmp_path), out_dir)
        .first()
        .drop_id
        == new_drop_id
    )
    assert rotate(day(7)) == Counter([(stale_id, "kept"), (new_drop_id, "archived")])


def test_settle_threshold_is_inclusive_and_timezone_aware(spark, tables, tmp_path):
    settled_id = tables.drop(modified=day(0, seconds=-30))
    tables.drop(modified=day(0, seconds=-29.999999))
    now = day(0, hours=2).replace(tzinfo=timezone(timedelta(hours=2)))
    result = rollbook.latest_settled_drop(spark, tables.write(tmp_path), now=now)
    assert to_multiset(
        result, "drop_id", "settled_count", "unsettled_count"
    ) == Counter([(settled_id, 1, 1)])


def test_downloads_are_staged_byte_for_byte(
    spark, tables, tmp_path, out_dir, as_if_large
):
    records = ["\ufeffa,b", "", '"cut\r\noff', "NA, é", "1", "2", "3"]
    tables.drop(*records, name="Lotería [draft].csv", modified=day(3))
    tables.drop(name="empty.txt")
    tables.drop("one", name="_twice.csv", modified=day(1, microseconds=5))
    tables.drop("other", name="_twice.csv", modified=day(2))
    tables.drop("alone in its folder", network=2)
    rollbook.download_landing_files(spark, tables.write(tmp_path), out_dir)

    (staging_dir,) = Path(out_dir).glob("staging/*/files")
    contents = {
        file: read_folder_text(file) if file.is_dir() else file.read_text()
        for file in staging_dir.glob("*/*/*")
    }
    assert {
        str(file.relative_to(staging_dir)): text for file, text in contents.items()
    } == {
        "1/1/Lotería [draft].csv": "".join(f"{record}\n" for record in records),
        "1/2/empty.txt": "",
        "1/3/_twice.csv": "one\n",
        "1/4/_twice.csv": "other\n",
    }
    expected_mtimes = {1: day(3), 2: day(0), 3: day(1, microseconds=5), 4: day(2)}
    assert (
        dict(
            output(spark, out_dir, "staging")
            .latest("listing")
            .select("file_id", "modified_at")
            .collect()
        )
        == expected_mtimes
    )
    for drop_id, mtime in expected_mtimes.items():
        actual_mtimes_ns = {
            file.stat().st_mtime_ns
            for file in (staging_dir / f"1/{drop_id}").rglob("*")
            if file.is_file()
        }
        assert actual_mtimes_ns == {
            (mtime - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
        }


def test_quarantine_salvages_valid_records_and_logs_no_values(
    spark, tables, tmp_path, out_dir, caplog
):
    # The malformed records are synthetic.
    tables.drop("a,b", "good", "private,too,long", " ", '"private', "1,2")
    tables.drop("a,a", "lost with its header")
    tables.drop("a,b", "sound")
    with caplog.at_level(logging.INFO, "rollbook"):
        rollbook.quarantine_bad_records(spark, tables.write(tmp_path), out_dir)

    quarantine = output(spark, out_dir, "quarantine")
    assert to_multiset(
        quarantine.latest("quarantined"), "reason", "record_text"
    ) == Counter(
        [
            ("too_many_fields", "private,too,long"),
            ("bad_quoting", '"private'),
            ("bad_header", "a,a"),
        ]
    )
    assert to_multiset(quarantine.latest("salvaged"), "record_text") == Counter(
        [("a,b",), ("good",), ("1,2",)]
    )
    assert "3 records" in caplog.text
    assert "private" not in caplog.text


def test_header_drift_can_be_filtered_by_side(spark, tables, tmp_path):
    tables.drop("Application_ID,ZIP-code")
    data_dir = tables.write(tmp_path)
    for side, expected in {
        "missing": (3, "Zip"),
        "unexpected": (2, "ZIP-code"),
    }.items():
        drift = rollbook.drop_header_drift(spark, data_dir, side=side)
        assert to_multiset(drift, "ordinal", "column_name") == Counter([expected])
    with pytest.raises(ValueError, match="exactly one side"):
        rollbook.drop_header_drift(spark, data_dir, side="neither")


def test_one_sided_drift_rejects_request_for_both_sides(spark):
    headers = spark.createDataFrame([(["a"],)], "names array<string>")
    with pytest.raises(ValueError, match="exactly one side"):
        detect_one_sided_drift(
            headers, Contract({"a": "a"}), missing=True, unexpected=True
        )
