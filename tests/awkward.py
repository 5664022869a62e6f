"""A synthetic dataset of edge cases that still conforms to the input schemas.

It covers extreme IDs, boundary timestamps, ties, fractional seconds, duplicates, nulls, strings
differing only in case or encoding, skew (one user has a third of the rows) and malformed exports.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.building import (
    parse_time,
    day,
    make_job_run,
    make_message,
    make_outbox_entry,
    make_receipt,
    view,
)

SKEWED_USER_ID = 7
USER_IDS = [-(2**63), -5, 0, 2**31, 2**63 - 1, *range(1, 60)]
EDGE_CASE_STRINGS = [
    None,
    "",
    "all",
    "iOS",
    "ios",
    "iOS ",
    "ｉOS",
    "\U0001f4f1",
    "a'b{c}%s",
    "x" * 300,
]
BOUNDARY_TIMES = [
    *(
        "08-27 00:00",
        "09-03 00:00",
        "09-08 00:00",
        "09-10 00:00",
        "09-11 00:00",
        "09-12 00:00",
    ),
    *("09-16 13:00", "09-18 00:00", "09-19 00:00", "09-19 16:15", "09-19 16:30"),
]
BOUNDARY_OFFSETS_SECONDS = [
    0,
    1,
    -1,
    0.000001,
    -0.000001,
    300,
    1799,
    1800,
    -1800,
    3600,
    -3600,
    3601,
]
ARRIVAL_LAGS_SECONDS = [
    *[0.25] * 24,
    0,
    -40,
    299.999,
    300,
    1200,
    13 * 3600,
    37 * 3600,
    5 * 86_400,
]


def _random_timestamp(rng: random.Random) -> datetime:
    draw = rng.random()
    if draw < 0.25:
        return parse_time(rng.choice(BOUNDARY_TIMES)) + timedelta(
            seconds=rng.choice(BOUNDARY_OFFSETS_SECONDS)
        )
    if draw < 0.55:
        return parse_time("09-18 06:00") + timedelta(seconds=rng.randrange(36 * 3600))
    return parse_time("08-20 00:00") + timedelta(minutes=10 * rng.randrange(31 * 144))


def _random_common_columns(rng: random.Random) -> dict:
    user_id = SKEWED_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)
    signup_time = parse_time("08-20 00:00") + timedelta(
        days=[0, 2, 9, 16, 23, 23, 28][user_id % 7]
    )
    event_time = max(_random_timestamp(rng), signup_time)
    is_dirty = rng.random() < 0.2
    return {
        "user_id": user_id,
        "time": event_time,
        "arrived": event_time + timedelta(seconds=rng.choice(ARRIVAL_LAGS_SECONDS)),
        "age": rng.choice([None, -1, 0, 9, 10, 999]) if is_dirty else 20 + user_id % 3,
        "gender": rng.choice([None, 9]) if is_dirty else user_id % 2,
        "os": (
            rng.choice(EDGE_CASE_STRINGS)
            if is_dirty
            else ["iOS", "Android"][user_id % 3 % 2]
        ),
    }


def _add_duplicate_deliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    delays = [timedelta(0), timedelta(seconds=2), timedelta(days=3)]
    duplicates = rng.sample(rows, len(rows) // 10)
    return rows + [
        row | {"received_at": row["received_at"] + rng.choice(delays)}
        for row in duplicates
    ]


def feed_rows(count: int = 3_000) -> list[dict]:
    rng, rows = random.Random(1), []
    for _ in range(count):
        columns = _random_common_columns(rng)
        is_dirty = rng.random() < 0.1
        columns["action"] = rng.choice(
            [*["view"] * 12, *["like"] * 5, None, "View", "like "]
        )
        columns["post_id"] = rng.choice([None, -1, 1, 1, 1, *range(2, 16)])
        columns["source"] = rng.choice(
            EDGE_CASE_STRINGS if is_dirty else ["ads", "ads", "organic"]
        )
        columns["exp_group"] = (
            rng.choice([None, -1, 2, 10]) if is_dirty else columns["user_id"] % 5
        )
        rows.append(view(**columns))
    return _add_duplicate_deliveries(rng, rows)


def generate_message_rows(count: int = 1_000) -> list[dict]:
    rng, rows = random.Random(2), []
    for _ in range(count):
        columns = _random_common_columns(rng)
        sender_id = columns["user_id"]
        contact_ids = [sender_id ^ 1, sender_id ^ 1, sender_id ^ 3]
        receiver_id = rng.choice(
            [None, sender_id, 10**12, rng.choice(USER_IDS), *contact_ids]
        )
        rows.append(make_message(receiver_id=receiver_id, **columns))
    return _add_duplicate_deliveries(rng, rows)


def generate_export_rows() -> list[dict]:
    """Generate export lines by replacing each field of a valid line with each edge-case value."""
    valid_fields = {
        "feed": [
            "12",
            "34",
            "2022-09-17 08:05:59",
            "view",
            "30",
            "1",
            "iOS",
            "ads",
            "2",
        ],
        "messages": ["12", "34", "2022-09-17 08:05:59", "30", "1", "iOS"],
    }
    edge_case_values = [
        *(
            "\\N",
            "\\n",
            "",
            " 7",
            "7 ",
            "7\n",
            "+7",
            "-0",
            "007",
            "-",
            "7.0",
            "1e3",
            "７",
        ),
        *(
            "2147483648",
            "-2147483648",
            "-9223372036854775808",
            "9223372036854775808",
            "a\tb",
        ),
        *(
            "2022-02-29 00:00:00",
            "2020-02-29 23:59:59",
            "2022-09-17 24:00:00",
            "like",
            '"view"',
        ),
        *(
            "2022-09-17 08:05:60",
            "2022-9-17 08:05:59",
            "2022-09-17T08:05:59",
            "2022-09-17",
        ),
        *("0000-01-01 00:00:00", "0001-01-01 00:00:00", "1582-10-10 00:00:00"),
        *("9999-12-31 23:59:59", "2022-09-11 00:30:00", "2022-09-17 08:05:59.0"),
    ]
    lines = [("Feed", "\t".join(valid_fields["feed"]))]
    for log_name, fields in valid_fields.items():
        lines += [
            (log_name, text)
            for text in (None, "", ",".join(fields), "\t".join(fields[:-1]))
        ]
        for position in range(len(fields)):
            for text in [fields[position], *edge_case_values]:
                lines.append(
                    (
                        log_name,
                        "\t".join([*fields[:position], text, *fields[position + 1 :]]),
                    )
                )
    file_names = ["a.tsv", "A.tsv", "", "dir/b=c.tsv", "é.tsv"]
    return [
        {
            "line_id": index - 3,
            "log_name": log_name,
            "file_name": file_names[index % 5],
            "line": line,
        }
        for index, (log_name, line) in enumerate(lines)
    ]


def generate_experiment_rows() -> list[dict]:
    experiments = [
        (1, 2, "09-03", "09-09"),
        (1, 2, "09-03", "09-09"),
        (2, 2, "08-27", None),
        (-1, 10, "08-01", "12-31"),
        (0, 3, "09-18", "09-18"),
        (0, 3, "09-10", "09-01"),
        (8, 1, "09-01", "09-12"),
        (1, 4, "10-01", None),
    ]
    return [
        {
            "experiment_id": index,
            "control_group": control,
            "treatment_group": treatment,
            "start_date": day(start),
            "end_date": end and day(end),
        }
        for index, (control, treatment, start, end) in enumerate(experiments)
    ]


def generate_campaign_rows() -> list[dict]:
    campaigns = [
        ("ads", "08-20", "100.10"),
        ("ads", "08-22", "0.00"),
        ("ads", "09-12", None),
        ("ads", "09-12", "7.77"),
        ("organic", "09-17", "9999999999.99"),
        ("", "09-12", "1.00"),
        ("Ads", "09-05", "5.00"),
        ("ads", "09-19", "5.00"),
    ]
    return [
        {
            "campaign_id": index,
            "source": source,
            "cohort_date": day(cohort_date),
            "spend": spend and Decimal(spend),
        }
        for index, (source, cohort_date, spend) in enumerate(campaigns)
    ]


def generate_job_run_rows() -> list[dict]:
    rng, rows = random.Random(3), []
    schedule = [
        ("slices", parse_time("09-01 13:00") + timedelta(days=index))
        for index in range(20)
    ]
    schedule += [
        ("alerts", parse_time("09-17 22:00") + index * timedelta(minutes=45))
        for index in range(60)
    ]
    for job, scheduled_at in [
        *schedule,
        ("alerts", parse_time("09-03 00:00")),
        ("alerts", parse_time("09-25 00:00")),
    ]:
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            delay = timedelta(seconds=rng.choice([0, 0, 0.25, 300, 900, 3 * 86_400]))
            state = rng.choice([*["success"] * 5, "failed", "Success", None])
            rows.append(
                make_job_run(len(rows), job, scheduled_at, scheduled_at + delay, state)
            )
    return rows


def _random_message_key(rng: random.Random) -> tuple:
    kind = rng.choice(["report", "alert", "Report"])
    return (
        rng.choice(USER_IDS[:8]),
        kind,
        rng.choice(["09-11 23:45", "09-12 00:00", "09-19 11:00"]),
    )


def generate_outbox_rows(count: int = 120) -> list[dict]:
    rng = random.Random(4)
    return [
        make_outbox_entry(
            -index,
            _random_message_key(rng),
            rng.choice(BOUNDARY_TIMES[5:8]),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for index in range(count)
    ]


def generate_receipt_rows(count: int = 700) -> list[dict]:
    rng, rows = random.Random(5), []
    for _ in range(count):
        part_no = rng.choice([None, -1, 0, 0, 0, 1, 1, 2, 3, 4])
        outcome = rng.choice(
            ["sent", "sent", "sent", "failed", None, "Sent", "sent ", ""]
        )
        attempt = (
            _random_message_key(rng),
            part_no,
            rng.choice(BOUNDARY_TIMES),
            outcome,
        )
        rows += [
            make_receipt(*attempt, rng.choice(BOUNDARY_TIMES))
            for _ in range(rng.choice([1, 1, 3]))
        ]
    return rows


def generate_all_tables() -> dict[str, list[dict]]:
    return {
        "feed_actions": feed_rows(),
        "message_actions": generate_message_rows(),
        "export_lines": generate_export_rows(),
        "experiments": generate_experiment_rows(),
        "campaigns": generate_campaign_rows(),
        "job_runs": generate_job_run_rows(),
        "outbox_entries": generate_outbox_rows(),
        "delivery_receipts": generate_receipt_rows(),
    }
