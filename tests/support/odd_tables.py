"""Generate random tables in which nearly every row is an edge case. The corrupted text is synthetic."""

import random

from rollbook.settings import YEAR_COLUMN
from tests.support.plain_csv import written
from tests.support.tables import CURRENT, HISTORY, REPORT, Tables, day

_CONTRACT = {
    "Application_ID": "Application_ID",
    "Application_Status": "Application_Status",
    "School_Applying_to": "School_Applying_to",
    "19_digit-case.id": "case_id",
    'say "why", briefly': "reason",
}
_OTHER_NAMES = [
    *(YEAR_COLUMN, "case_id", "application_id", "Last_Update_Date"),
    *("", " reason", "Año", "NA", "a\nb", "x" * 30),
]
_TOKENS = ("", "NA", "None", "#N/A N/A", 'n,"a"')
_VALUES = [
    *_TOKENS,
    *(
        "none",
        " NA",
        " ",
        "02134",
        "2134.0",
        "1.2e+18",
        "1e+5",
        "0",
        "1234567890123456789",
        "٠٢",
        "07\n",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        'x""y',
        "two\r\nlines",
        "\r",
        "back\\slash\\",
        "😀",
        "\x00",
        "$1",
        "\ufeffmark",
    ),
]
_BAD_RECORDS = ['"never closed', '"closed"early,1', "bare\nbreak", "bare\r", "," * 12]
_PATHS = [
    *(CURRENT.format(year) for year in (2027, 2026, 2025, "２０２７")),
    *(HISTORY.format(year) for year in (2026, 2025, 2024, 2023)),
    "applications_historical/late intake/raw_data_2024.csv",
    "applications_historical/../paper: forms.csv",
    "applications_historical_old.csv",
    "applications_historical/raw_data_2022.CSV",
    "applications/raw_data_2027.csv\n",
]
_SECONDS = [0, 0, 1e-6, 30, 30.000001, 1770, 1770.000001, 7200, -30, -29.999999]


def generate_edge_case_tables(seed):
    """Generate tables for 12 networks, with row counts heavily skewed towards the first."""
    rng = random.Random(seed)
    tables = Tables(_CONTRACT, _TOKENS)
    for network in range(1, 13):
        weight = 5 if network == 1 else rng.choice([0, 1, 1, 1, 1])
        _add_drops(tables, rng, network, 6 * weight + 1)
        _add_stored_files(tables, rng, network)
        _add_runs(tables, rng, network, 8 * weight)
        _add_exports(tables, rng, network, 5 * weight)
    for name in ("landing_records", "stored_records"):
        tables.rows[name] += [(-7, 0, "Application_ID"), (-7, 1, "of no listed file")]
    for rows in tables.rows.values():
        rng.shuffle(rows)
    for network in range(1, 13):
        for path in rng.choices(_PATHS[:6], k=3):
            columns = _random_header(rng, [*_CONTRACT.values(), YEAR_COLUMN], 0.4)
            tables.republished(path, *_random_file(rng, columns), network=network)
    return tables


def _random_time(rng):
    """Return a timestamp likely to tie with others or fall on a wait, file stability or expiry boundary."""
    return day(rng.choice([-59, 1, 1, 30, 61]), seconds=rng.choice(_SECONDS))


def _random_header(rng, columns, drift_probability):
    columns = list(columns)
    while rng.random() < drift_probability:
        change = rng.choice(["add", "add", "add", "remove", "shuffle"])
        if change == "add":
            columns.insert(rng.randint(0, len(columns)), rng.choice(_OTHER_NAMES))
        elif change == "remove" and len(columns) > 1:
            columns.remove(rng.choice(columns))
        else:
            rng.shuffle(columns)
    return columns


def _record(rng, values):
    def format_field(value):
        if rng.random() < 0.2:
            return '"' + value.replace('"', '""') + '"'
        can_skip_quoting = not value.startswith('"') and not set(value) & set(",\r\n")
        return value if can_skip_quoting else written([value])

    return ",".join(map(format_field, values))


def _random_file(rng, columns, values=_VALUES):
    header = rng.choice(["", "", "\ufeff"]) + _record(rng, columns)
    records = [
        header if rng.random() < 0.94 else rng.choice([None, "\ufeff ", *_BAD_RECORDS])
    ]
    for _ in range(rng.choice([0, 2, 5, 9, 14])):
        row = [
            rng.choice([*"1234567", "NA"] if column == "Application_ID" else values)
            for column in columns
        ]
        n_fields = len(row) if rng.random() < 0.85 else rng.randrange(len(row))
        records.append(_record(rng, row[:n_fields]))
    if rng.random() < 0.3:
        records.append(
            rng.choice(
                ["", "  ", "\t", '""', records[-1] or "", rng.choice(_BAD_RECORDS)]
            )
        )
    return records


def _add_drops(tables, rng, network, count):
    records = None
    for _ in range(count):
        if records is None or rng.random() < 0.7:
            records = _random_file(rng, _random_header(rng, _CONTRACT, 0.4))
        elif rng.random() < 0.4:
            records = [records[0], *reversed(records[1:])]
        tables.drop(
            *records,
            network=network,
            endpoint=rng.choice([None, "", "main", "Ñ"]),
            folder=rng.choice(
                ["", "", "", "archive", "archive", "archive/kept", "/hold"]
            ),
            name=rng.choice(
                [
                    REPORT,
                    REPORT,
                    REPORT,
                    REPORT,
                    f"../Copy of {REPORT}.part",
                    REPORT.lower(),
                ]
            ),
            modified=_random_time(rng),
            arrived=_random_time(rng),
        )


def _add_stored_files(tables, rng, network):
    values = rng.sample(_VALUES, 8)
    for path in rng.sample(_PATHS, 11):
        columns = _random_header(rng, [*_CONTRACT.values(), YEAR_COLUMN], 0.6)
        if rng.random() < 0.3:
            columns = [
                f"old {column}" if column in ("case_id", "reason") else column
                for column in columns
            ]
        tables.stored(path, *_random_file(rng, columns, values), network=network)


def _add_runs(tables, rng, network, count):
    columns = ["case_id", "reason", "Application_Status", "Año", "", "unused", "spare"]
    for _ in range(count):
        renames = [
            tuple(rng.choices(columns, k=2))
            for _ in range(rng.choice([0, 0, 0, 1, 2, 4]))
        ]
        if renames and rng.random() < 0.3:
            renames.append(renames[0][::-1])
        tables.run(
            _random_time(rng),
            network=network,
            year=rng.choice(
                ["2027", "2027", "2027", "2026", None, "2027\n", "２０２７", "27"]
            ),
            flags=rng.sample(
                ["warehouse", "align", "tracker", "schema"], rng.choice([0, 0, 1, 2])
            ),
            renames=renames,
        )


def _add_exports(tables, rng, network, size):
    def random_student_id():
        return rng.choice([None, "NA", None, str(rng.randrange(6 * size))])

    for year in ("2025", "2026", ""):
        for day_number in range(rng.randint(1, 6) if size else 0):
            application_ids = [
                None,
                "NA",
                *(f"{'é😀a'[index % 3]}{index}" for index in range(size)),
            ]
            rows = [
                {
                    "application_id": application_id,
                    "portal_student_id": random_student_id(),
                    "sis_student_id": random_student_id(),
                    "application_status": rng.choice(
                        ["Offered", "Offered", "Offered", "offered", None, "NA"]
                    ),
                    rng.choice(
                        ["school_applying_to", "grade_applying_to", "notes"]
                    ): rng.choice(_VALUES[:7]),
                }
                for application_id in (
                    rng.choices(application_ids, k=size + 2)
                    if rng.random() < 0.85
                    else [None, ""]
                )
            ]
            tables.export(day(day_number), *rows, network=network, year=year)
            tables.export(
                day(day_number), *rows[:2], network=network, year=year, received=day(40)
            )
