"""Small edge-case tables with skewed keys, ties, duplicates, nulls, 64-bit ids and malformed text.

All data is synthetic, including the deliberately corrupted values.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from podiumfit.racing.results import RESULTS_COLUMN_MAPPING, FINISH_POSITION_DESIGN

HEADER = ",".join(RESULTS_COLUMN_MAPPING)
DRIVER_IDS = [3_000_000_000 + 37 * i for i in range(24)]
RACE_IDS = list(range(-3, 57))

INVALID_NUMBERS = [
    None,
    "",
    "\\N",
    "NaN",
    "1e3",
    "12,5",
    "-",
    "1.2.3",
    "2147483648",
    "\uff15\uff17",
    "\xa041",
    "\x0157",
]
EDGE_CASE_NUMBER_FORMATS = [
    " {} ",
    "+{}",
    "0{}",
    "{}.",
    "{}.999",
    "{}\t",
    "\n{}\r\n",
    "\x0b{}\x0c",
]
INVALID_LAP_TIMES = [
    None,
    "",
    "\\N",
    " \\N",
    "DNF",
    "1:75.000",
    "1:27.4",
    "1:02:27.452",
    "-1:27.452",
    "87.452",
    "1:27.452\n",
]
EDGE_CASE_LAP_TIMES = [
    " 1:27.452 ",
    "01:27.452",
    "59:59.999",
    "61:27.452",
    "0061:27.452",
    "9999:59.999",
    "10000:00.000",
]
INVALID_DATES = [
    None,
    "",
    "\\N",
    "2011-02-30",
    "2008-5-4",
    " 2010-01-01",
    "2010-01-01\n",
    "0000-00-00",
    "0000-01-01",
]
POSITION_TEXTS = [" 7 ", "R", " d", "W", "n", "E", "F", "RR", "\tR", "7\n", "", None]
INVALID_START_TIMES = [None, "24:00:00", "1:00:00", "10:00", "10:00:60", "10:00:00 "]
INVALID_TIME_ZONES = [None, "", "PST", "+02:00", "asia/tokyo", "localtime", "UTC,UTC"]
REMARKS = [
    None,
    "",
    "\\N",
    " padded ",
    "a,b",
    'said "no"',
    '"',
    "back\\",
    '\\"',
    "one\ntwo",
    "cr\rlf\r\n",
    "#1",
]
REMARKS += ["\ufeffmark", "caf\xe9 \U0001f3c1", "nul\0", HEADER, '"x", ' * 3000]
PARAM_VALUES = [
    "1",
    "1.0",
    " 0.5",
    ".5",
    "5.",
    "1e-05",
    "1E+2",
    "0.30000000000000004",
    "0.0000005",
    "0.00000049",
]
PARAM_VALUES += [
    "999999.9999999",
    "1000000",
    "1e999",
    "1e-999",
    "-1",
    "+1",
    "None",
    "auto",
    "",
    ".",
    "1d",
    "\t1",
]


def _random_number_text(rng, value):
    random_value = rng.random()
    if random_value < 0.02:
        return rng.choice(INVALID_NUMBERS)
    return (
        rng.choice(EDGE_CASE_NUMBER_FORMATS).format(value)
        if random_value < 0.1
        else str(value)
    )


def _random_lap_time(rng):
    if rng.random() < 0.2:
        return rng.choice(INVALID_LAP_TIMES + EDGE_CASE_LAP_TIMES)
    return f"1:{rng.randrange(20, 24)}.{rng.randrange(4) * 250:03d}"


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng):
    """Return a timestamp in or near a daylight saving gap, sampled from a small set to produce ties."""
    return datetime(2023, 3, 12, 2, 30) + timedelta(
        days=rng.choice([0, 0, 20, 238]), seconds=rng.randrange(3) * 0.6
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def result(rng, result_id):
    laps = rng.randrange(20, 70)
    speed = rng.randrange(170, 240)
    status = rng.choice([1, 1, 4, 11, 12])
    constructor_id = _skewed_choice(rng, [1, 2, 3, 4, 5, 2**40, *range(6, 12)])
    position = max(
        1, round(45 - 0.25 * laps - 0.12 * speed + 0.4 * status + rng.gauss(0, 3))
    )
    return {
        "result_id": result_id,
        "race_id": _skewed_choice(rng, RACE_IDS),
        "driver_id": (
            DRIVER_IDS[1] if constructor_id == 2 else _skewed_choice(rng, DRIVER_IDS)
        ),
        "constructor_id": constructor_id,
        "grid": _random_number_text(rng, position + rng.randrange(6)),
        "position_text": rng.choice([str(position), *POSITION_TEXTS]),
        "position_order": _random_number_text(
            rng, 9 if constructor_id == 3 else position
        ),
        "points": rng.choice(
            ["0", "0.5", "-.5", ".", "25", "-1.9", "2147483647.9", "-2147483648", None]
        ),
        "laps": _random_number_text(rng, laps),
        "fastest_lap": _random_number_text(
            rng, laps if constructor_id == 4 else rng.randrange(1, laps)
        ),
        "fastest_lap_time": _random_lap_time(rng),
        "fastest_lap_speed": _random_number_text(
            rng, f"{speed}.{rng.randrange(1000):03d}"
        ),
        "status_id": _random_number_text(rng, status),
        "remarks": rng.choice(REMARKS) if rng.random() < 0.15 else "\\N",
    }


def to_csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(row.values())
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _generate_csv_lines(rng):
    def make_lines(ids, quoting=csv.QUOTE_MINIMAL):
        return [to_csv_line(result(rng, result_id), quoting) for result_id in ids]

    fields = ",".join("1" * 13)
    bad_lines = [
        "",
        " ",
        "# note",
        fields,
        f"{fields},1,1",
        f'{fields},a"b',
        f'{fields},"open',
        f'{fields},"a"b',
    ]
    bad_lines += [f'{fields}, "a"', f'{fields},"""', "," * 13, f'{fields},""""', HEADER]
    main = [
        HEADER,
        *make_lines(range(400)),
        *bad_lines,
        *make_lines([" 17 ", "+18.5", "x", "", 2**63 - 1, 2**63, -5]),
    ]
    files = {
        "main.csv": main,
        "again.csv": main[:120],
        "marked name.csv": [
            "\ufeff" + HEADER.upper(),
            *make_lines(range(500, 600), csv.QUOTE_ALL),
        ],
        "swapped.csv": [
            HEADER.replace("points,laps", "laps,points"),
            *make_lines(range(600, 605)),
        ],
        "headless.csv": make_lines(range(610, 615)),
        "late_header.csv": ["", HEADER, *make_lines(range(620, 625))],
        "header_only.csv": [HEADER],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_race_tables(rng):
    def random_join_keys():
        return {
            "race_id": _skewed_choice(rng, RACE_IDS[:12] + [99]),
            "driver_id": _skewed_choice(rng, DRIVER_IDS + [-1]),
        }

    durations = [
        "23.512",
        "3.000",
        " 24.100 ",
        "99.999",
        "100.000",
        "1:03.250",
        "23,512",
        "-4.000",
        "22.5",
        None,
    ]
    laps = [
        {
            **random_join_keys(),
            "lap": rng.choice([None, *"123456"]),
            "lap_position": rng.choice([None, "1"]),
        }
        | {"lap_time": _random_lap_time(rng)}
        for _ in range(1500)
    ]
    stops = [
        {
            **random_join_keys(),
            "stop_no": rng.choice([None, *"123"]),
            "duration": rng.choice(durations),
        }
        for _ in range(300)
    ]
    stops.append({"race_id": 1, "driver_id": 7, "duration": "slow"})
    birth_dates = [
        "1980-02-29",
        "1990-03-01",
        "1985-01-01",
        "1985-01-02",
        "2024-01-01",
        "2024-01-02",
        "1500-06-15",
    ]
    birth_dates += [*INVALID_DATES[:6], *(f"19{70 + i}-0{1 + i}-14" for i in range(9))]
    drivers = [
        {
            "driver_id": driver_id,
            "driver_ref": rng.choice([None, f" {driver_id}"]),
            "surname": "e\u0301",
            "dob": dob,
        }
        for driver_id, dob in zip([*DRIVER_IDS[:-3], 5], birth_dates)
    ]
    schedule = [
        ("2021-02-28", "12:00:00", "Asia/Kolkata"),
        ("2021-03-01", "00:00:00", "UTC"),
        ("2021-03-14", "02:30:00", "America/Los_Angeles"),
        ("2021-11-07", "01:30:00", "America/Los_Angeles"),
        ("2011-12-30", "12:00:00", "Pacific/Apia"),
        ("1969-12-31", "23:59:59", "Europe/London"),
        *(("2020-02-29", time, "Asia/Tokyo") for time in INVALID_START_TIMES),
        *(("2015-07-19", "11:00:00", zone) for zone in INVALID_TIME_ZONES),
        *((race_date, "11:00:00", "Europe/Rome") for race_date in INVALID_DATES),
    ]
    schedule += [
        (f"20{10 + i % 9}-06-0{1 + i % 7}", "14:00:00", "Europe/Rome")
        for i in range(40)
    ]
    races = [
        {
            "race_id": race,
            "season": 2000 + race // 11 * 2,
            "race_date": race_date,
            "start_time": time,
            "time_zone": zone,
        }
        for race, (race_date, time, zone) in zip(
            [*(race for race in RACE_IDS if race % 7 != 2), 77], schedule
        )
    ]
    timing_tables = {
        "lap_times": _with_duplicates(rng, laps),
        "pit_stops": _with_duplicates(rng, stops),
    }
    return {**timing_tables, "drivers": drivers, "races": races}


def _random_weights(rng):
    entries = [
        {
            "feature": rng.choice(FINISH_POSITION_DESIGN.features),
            "coefficient": rng.choice([0.0, -0.0, 0.25, -0.25, 2.0**-30]),
        }
        for _ in range(rng.randrange(7))
    ]
    invalid_entries = [
        None,
        {"coefficient": 1.0},
        {"feature": "Laps", "coefficient": 1.0},
        {"feature": "laps"},
    ]
    invalid_entries += [
        {"feature": "laps", "coefficient": value} for value in (math.nan, -math.inf)
    ]
    return rng.choice(
        [entries, entries, entries, [*entries, rng.choice(invalid_entries)], None]
    )


def _generate_run_history(rng):
    run_ids = [f"{rng.getrandbits(128):032x}" for _ in range(240)]
    runs = [
        {
            "run_id": run_id,
            "experiment_id": _skewed_choice(rng, [1, -2, 2**40, 7, 8]),
            "parent_run_id": rng.choice(
                [None, _skewed_choice(rng, [*run_ids[:12], run_ids[-1], ""])]
            ),
            "run_name": rng.choice([None, "", "trial"]),
            "run_status": rng.choice(
                ["FINISHED"] * 8 + ["FAILED", "KILLED", "RUNNING", "finished"]
            ),
            "started_at": _random_timestamp(rng),
            "ended_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
        }
        for run_id in run_ids[:-10]
    ]
    runs.append(
        {
            "run_id": "silent",
            "experiment_id": 9,
            "run_status": "RUNNING",
            "started_at": _random_timestamp(rng),
        }
    )
    param_choices = {
        "regParam": PARAM_VALUES,
        "elasticNetParam": PARAM_VALUES,
        "regparam": ["1"],
        "maxIter": ["10"],
    }
    param_choices["fitIntercept"] = ["True", "true", " FALSE ", "1", "yes"]
    params = [
        {"run_id": run_id, "param_key": key, "param_value": rng.choice(choices)}
        for run_id in run_ids
        for key, choices in param_choices.items()
        if rng.random() < 0.85
    ]
    metrics = [
        {
            "run_id": _skewed_choice(rng, run_ids),
            "metric_key": rng.choice(
                ["rmse"] * 4 + ["RMSE", "mse", "mae", "r2", "test_rmse"]
            ),
            "metric_value": rng.choice(
                [1.5, 2.0, 2.5, 3.25, 4.0, math.nan, math.inf, -math.inf]
            ),
            "logged_at": _random_timestamp(rng),
        }
        for _ in range(2500)
    ]
    models = [
        {
            "model_id": model_id,
            "run_id": rng.choice(run_ids),
            "artifact_path": "model",
            "saved_at": _random_timestamp(rng),
            "intercept": rng.choice([3.0, 8.5, 12.0, 0.0, None, math.nan]),
            "weights": _random_weights(rng),
        }
        for model_id in range(200)
    ]
    log_tables = {
        "run_params": _with_duplicates(rng, params),
        "run_metrics": _with_duplicates(rng, metrics),
    }
    return {"tracked_runs": runs, **log_tables, "run_models": models}


def tables():
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    result_ids = [*range(-20, 880), 2**62, 2**62 + 1]
    updates = [
        {
            "update_id": update_id,
            "issued_at": _random_timestamp(rng),
            "withdrawn": rng.random() < 0.25,
        }
        | result(rng, _skewed_choice(rng, range(700, 1000, 3)))
        for update_id in range(300)
    ]
    listings = [
        {
            "listing_id": listing_id,
            "bedrooms": rng.choice([None, *[listing_id % 6] * 12]),
            "bathrooms": rng.choice(
                [None, math.nan, math.inf, *[1.0, 1.5, 2.0, 3.5] * 6]
            ),
            "price": rng.choice(
                [
                    None,
                    0.0,
                    -math.inf,
                    9e6,
                    *[listing_id % 6 * 8e4 + rng.randrange(10**5)] * 30,
                ]
            ),
        }
        for listing_id in range(300)
    ]
    results = [
        result(rng, result_id) for result_id in rng.sample(result_ids, len(result_ids))
    ]
    duplicate_results = [
        row | {"result_id": -100 - i} for i, row in enumerate(results[:40])
    ]
    return {
        "race_results": results + duplicate_results,
        "result_updates": _with_duplicates(rng, updates),
        "result_csv_lines": _generate_csv_lines(rng),
        "house_listings": listings,
        **_generate_race_tables(rng),
        **_generate_run_history(rng),
    }
