import random
import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import sort_array

import rollbook
from rollbook.learning.recognition import extract_column_features
from rollbook.operators.files import FileSet
from rollbook.workspace import Workspace
from tests.support.outputs import to_multiset, output, read_published_files
from tests.support.tables import Tables, day

# All contact details are synthetic.
VALUE_GENERATORS = {
    "phone": lambda rng: f"(0{rng.randrange(10, 99)}) 555-01{rng.randrange(10, 99)}",
    "email": lambda rng: f"{''.join(rng.choices('abcdef', k=6))}@school.example",
    "born": lambda rng: f"201{rng.randrange(9)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)}",
    "status": lambda rng: rng.choice(["Offered", "Declined", "NA"]),
    "consent": lambda rng: rng.choice(["Granted", "Withheld"]),
}


def report(rng, columns, header=None, rows=20):
    return [
        ",".join(header or columns),
        *(
            ",".join(VALUE_GENERATORS[name](rng) for name in columns)
            for _ in range(rows)
        ),
    ]


def test_column_recognition_meets_holdout_accuracy_threshold(
    spark, sample_dir, out_dir
):
    predictions = rollbook.recognize_columns(spark, sample_dir, out_dir)
    metrics = (
        output(spark, out_dir, "reports/recognize_columns")
        .latest()
        .where("column_name IS NULL")
        .first()
    )
    assert metrics.columns >= 100
    assert metrics.accuracy >= 0.55
    assert predictions.where("predicted_name = column_name").count() == int(
        metrics.columns * metrics.accuracy + 0.5
    )
    assert predictions.where(
        "NOT (confidence BETWEEN 0 AND 1) OR value_count < 5"
    ).isEmpty()


def test_saved_model_recognizes_mislabeled_and_reordered_columns(
    spark, tmp_path, out_dir
):
    rng = random.Random(6)
    names = list(VALUE_GENERATORS)
    training_tables = Tables({name: name for name in names})
    for _ in range(6):
        training_tables.drop(*report(rng, names), folder="archive")
    assert rollbook.recognize_columns(
        spark, training_tables.write(tmp_path / "archive"), out_dir
    ).isEmpty()
    (model_path,) = Path(out_dir).glob("column_model/*/model")

    scoring_tables = Tables()
    scoring_tables.drop(
        *report(rng, names[::-1], header=["relabelled", *names[1:]], rows=2500)
    )
    scoring_tables.drop(*report(rng, names, rows=4))
    data_dir = scoring_tables.write(tmp_path / "delivery")
    predictions = rollbook.recognize_columns(
        spark, data_dir, out_dir, model_path=str(model_path)
    )
    assert to_multiset(predictions, "ordinal", "predicted_name") == Counter(
        enumerate(names[::-1], 1)
    )
    assert predictions.where("column_name = 'relabelled'").first().value_count == 2500

    untrained_predictions = rollbook.recognize_columns(spark, data_dir, out_dir)
    assert to_multiset(untrained_predictions, "predicted_name", "confidence") == {
        (None, None): len(names)
    }


def test_detects_injected_anomalies_and_ignores_normal_growth(
    spark, tables, tmp_path, either_size
):
    rng = random.Random(7)
    labels = ["too_small", "too_large", "fill_shift", "empty", "ok"]
    expected = {}
    for network in range(20):
        size = rng.randrange(20, 60)
        anomaly_index = rng.randrange(3, 7)
        for i in range(8):
            size = int(size * rng.uniform(0.97, 1.25))
            label = labels[network % 5] if i == anomaly_index else "ok"
            row_count = {"too_small": size // 3, "too_large": size * 6, "empty": 0}.get(
                label, size
            )
            zip_fill_rate = 0 if label == "fill_shift" else 0.9
            zip_codes = rng.choices(
                ["02134", "NA"], [zip_fill_rate, 1 - zip_fill_rate], k=row_count
            )
            rows = (
                f"{row},{zip_code},{rng.choice(['', 'x'])}"
                for row, zip_code in enumerate(zip_codes)
            )
            drop_id = tables.drop(
                "Application_ID,zip-code,sometimes",
                *rows,
                network=network,
                modified=day(i),
            )
            expected[drop_id] = label if i else "no_history"
    tables.drop("a", "broken,and so not judged")

    verdicts = rollbook.detect_abnormal_drops(spark, tables.write(tmp_path)).collect()
    assert {row.drop_id: row.verdict for row in verdicts} == expected
    assert {row.shifted_columns for row in verdicts if row.verdict == "fill_shift"} == {
        "zip-code"
    }


def test_persistent_anomaly_is_flagged_every_week(spark, tables, tmp_path):
    weeks = [
        (40, "02134"),
        (42, "02134"),
        *[(12, "02134")] * 3,
        *[(44, "NA")] * 8,
        (46, "02134"),
    ]
    for week, (size, zip_code) in enumerate(weeks):
        tables.drop(
            "Application_ID,zip-code",
            *(f"{row},{zip_code}" for row in range(size)),
            modified=day(7 * week),
        )
    verdicts = (
        rollbook.detect_abnormal_drops(spark, tables.write(tmp_path))
        .orderBy("drop_id")
        .collect()
    )
    assert [row.verdict for row in verdicts] == [
        "no_history",
        "ok",
        *["too_small"] * 3,
        *["fill_shift"] * 8,
        "ok",
    ]


@pytest.fixture
def held_report(spark, tables, tmp_path, out_dir):
    """Return the data directory and the drop ID of its latest report, which is on hold as anomalous."""
    for i, size in enumerate([30, 32, 9]):
        drop_id = tables.drop(
            "Application_ID,zip-code", *map(str, range(size)), modified=day(i)
        )
    tables.run(day(2, seconds=-1), flags=["warehouse"])
    rollbook.detect_abnormal_drops(spark, tables.write(tmp_path), out_dir)
    return str(tmp_path), drop_id


def test_ingest_jobs_skip_held_report_only_when_hold_is_enabled(
    spark, held_report, out_dir
):
    data_dir, _ = held_report
    assert (
        rollbook.ingest_run_report(spark, data_dir, out_dir, hold=True).first().status
        == "held_back"
    )
    assert rollbook.ingest_all_endpoints(spark, data_dir, out_dir, hold=True).isEmpty()
    assert (
        not rollbook.ingest_then_refresh(spark, data_dir, out_dir, hold=True)
        .first()
        .refresh_requested
    )
    assert (
        rollbook.run_nightly_ingest(spark, data_dir, out_dir, hold=True).first().outcome
        == "held_back"
    )
    assert read_published_files(spark, out_dir) == {}
    assert (
        rollbook.ingest_run_report(spark, data_dir, out_dir).first().status
        == "published"
    )


def test_approval_persists_releases_report_and_resets_baseline(
    spark, tables, held_report, out_dir
):
    data_dir, drop_id = held_report
    assert (
        rollbook.stream_ingest_year(spark, data_dir, out_dir, hold=True).first().drop_id
        == drop_id - 1
    )
    rollbook.detect_abnormal_drops(spark, data_dir, out_dir, approved=[drop_id])
    assert (
        rollbook.stream_ingest_year(spark, data_dir, out_dir, hold=True).first().drop_id
        == drop_id
    )

    tables.drop("Application_ID,zip-code", *map(str, range(10)), modified=day(3))
    assert (
        rollbook.detect_abnormal_drops(spark, tables.write(data_dir), out_dir)
        .where("held_back")
        .isEmpty()
    )


def test_same_distribution_yields_same_features_regardless_of_file_size(
    spark, tables, tmp_path
):
    for num_rows in (1_000, 20_000):
        tables.drop("code", *(f"{row // 4:06d}" for row in range(num_rows)))
    workspace = Workspace(spark, tables.write(tmp_path))
    small, large = (
        extract_column_features(workspace.drops(), workspace.tokens)
        .orderBy("value_count")
        .collect()
    )
    assert (small.distinct_count, large.distinct_count) == (250, 5_000)
    assert sorted(small.traits) == sorted(large.traits)


def test_malformed_reports_are_detected_without_second_pass(spark, tables, tmp_path):
    rows = [f"{row},02134" for row in range(6)]
    valid_id = tables.drop("id,zip", *rows, "short", " ")
    # Deliberately malformed records: truncated, text after a closing quote, and an extra empty field.
    for malformed in ('7,"cut', '"7"x', "7,02134,"):
        tables.drop("id,zip", *rows, malformed)
    tables.drop("id,id", *rows)
    workspace = Workspace(spark, tables.write(tmp_path))
    with mock.patch.object(
        FileSet, "profile", side_effect=AssertionError("a second pass")
    ):
        features = extract_column_features(workspace.drops(), workspace.tokens)
        verdicts = rollbook.detect_abnormal_drops(spark, workspace.data_dir)
    assert to_multiset(features, "file_id", "name", "value_count") == Counter(
        [(valid_id, "id", 7), (valid_id, "zip", 6)]
    )
    assert to_multiset(verdicts, "drop_id", "row_count") == {(valid_id, 7): 1}


def test_feature_extraction_shuffles_records_not_individual_values(
    spark, tables, tmp_path, capsys
):
    num_files, num_rows, num_columns = 3, 40, 60
    for _ in range(num_files):
        tables.drop(
            *(
                ",".join(f"{row}-{column}" for column in range(num_columns))
                for row in range(num_rows + 1)
            )
        )
    workspace = Workspace(spark, tables.write(tmp_path))
    features = extract_column_features(workspace.drops(), workspace.tokens)
    assert [column.distinct_count for column in features.collect()] == [
        num_rows
    ] * num_files * num_columns
    features.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2 * num_files * num_rows


def test_features_are_identical_whether_or_not_report_fits_in_one_task(
    spark, tables, tmp_path, configure
):
    rng = random.Random(9)
    small_id, large_id = (
        tables.drop(*report(rng, VALUE_GENERATORS, rows=num_rows))
        for num_rows in (30, 400)
    )
    # The last record is deliberately truncated.
    malformed_id = tables.drop(*report(rng, VALUE_GENERATORS, rows=400), '"cut')
    workspace = Workspace(spark, tables.write(tmp_path))

    def extract_features():
        return extract_column_features(workspace.drops(), workspace.tokens).withColumn(
            "traits", sort_array("traits")
        )

    baseline = sorted(extract_features().collect())
    assert Counter(column.file_id for column in baseline) == {
        small_id: len(VALUE_GENERATORS),
        large_id: len(VALUE_GENERATORS),
    }
    configure({"spark.rollbook.task_rows": "100"})
    cell_dfs = workspace.drops().gathered_cells(
        workspace.drops().outlines(), workspace.tokens
    )
    assert [set(to_multiset(df, "file_id")) for df in cell_dfs] == [
        {(small_id,)},
        {(large_id,), (malformed_id,)},
    ]
    assert sorted(extract_features().collect()) == baseline
