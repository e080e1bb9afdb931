import shutil
from collections import Counter
from pathlib import Path

import rollbook
from tests.support.outputs import to_multiset, output
from tests.support.tables import CURRENT, HISTORY, Tables


def test_consolidation_unions_schemas_by_column_name(
    spark, tmp_path, out_dir, either_size
):
    tables = Tables({"Application_ID": "Application_ID", "zip-code": "z.i`p"})
    tables.stored(
        CURRENT.format(2027),
        "Application_ID,z.i`p,school_year_4_digit",
        "1,02134,1999",
        "2",
        " ",
    )
    tables.stored(HISTORY.format(2025), "gone,zip-code,Application_ID", 'x,"a,\nb",NA')
    tables.stored(HISTORY.format(2024), "zip-code,z.i`p", "raw,published")
    tables.stored(HISTORY.format(2023), "Application_ID", "too,long")
    tables.stored(
        "applications_historical/paper.csv",
        "school_year_4_digit,Application_ID",
        "2020,3",
        "2020.0,4",
    )
    tables.stored("exports/raw_data_2022.csv", "Application_ID", "5")

    consolidated_df = rollbook.consolidate_years(spark, tables.write(tmp_path), out_dir)
    assert to_multiset(
        consolidated_df, "school_year_4_digit", "Application_ID", "`z.i``p`"
    ) == Counter(
        [
            ("2027", "1", "02134"),
            ("2027", "2", None),
            ("2025", None, "a,\nb"),
            ("2024", None, "published"),
            ("2020", "3", None),
            (None, "4", None),
        ]
    )
    assert list(Path(out_dir).glob("all_years/*/rows/school_year_4_digit=2025"))


def test_consolidation_resolves_column_aliases_and_reports_dropped_data(
    spark, tables, tmp_path, out_dir
):
    tables.stored(HISTORY.format(2025), "Number,Postcode,PLZ,Fax", "1,02134,second,NA")
    tables.stored(HISTORY.format(2025), "Number,Postcode", "2,00501", network=2)
    tables.stored(HISTORY.format(2024), "a", "too,long")
    tables.run(renames=[("Postcode", "Application_ID")])
    tables.run(renames=[("Postcode", "Zip"), ("PLZ", "Zip"), ("Zip", "Application_ID")])

    consolidated_df = rollbook.consolidate_years(
        spark, tables.write(tmp_path), out_dir, aliases={"Number": "Application_ID"}
    )
    assert to_multiset(consolidated_df, "Application_ID", "Zip") == Counter(
        [("1", "02134"), ("2", None)]
    )
    report_df = output(spark, out_dir, "reports/consolidate_years").latest()
    assert to_multiset(
        report_df, "network_id", "reason", "column_name", "values_lost"
    ) == Counter(
        [
            (1, "dropped_column", "PLZ", 1),
            (1, "dropped_column", "Fax", 0),
            (2, "dropped_column", "Postcode", 1),
            (1, "broken", None, None),
        ]
    )


def test_export_verification_detects_modified_and_missing_files(
    spark, tables, tmp_path, out_dir
):
    hidden_path = "applications_historical/_old/raw_data_2021.csv"
    paths = [*map(HISTORY.format, range(2022, 2026)), hidden_path]
    for path in paths:
        tables.stored(path, "a,b", '1,"two\nlines"', "3,4")
    data_dir = tables.write(tmp_path)

    def get_verdicts():
        return to_multiset(
            rollbook.export_stored_files(spark, data_dir, out_dir),
            "object_path",
            "verdict",
        )

    assert to_multiset(
        rollbook.export_stored_files(spark, data_dir, out_dir), "row_count", "verdict"
    ) == {(2, "ok"): 5}
    deleted_part, *modified_parts = (
        next(Path(out_dir).glob(f"store/*/csv/1/{path}/part-*")) for path in paths[:4]
    )
    deleted_part.unlink()
    for part, text in zip(
        modified_parts, ["", 'b,a\n1,"two\nlines"\n3,4\n', 'a,b\n1,"two\nlines"\n3,5\n']
    ):
        part.write_text(text)
    assert get_verdicts() == Counter(
        zip(paths, ["missing", "differs", "differs", "differs", "ok"])
    )

    shutil.rmtree(next(Path(out_dir).glob("store/*/csv")))
    assert get_verdicts() == Counter((path, "missing") for path in paths)
