"""Small retail and school datasets whose expected results can be computed by hand.

All names and contact details are synthetic.
"""

from datetime import date, datetime

ANALYSIS_TIME = datetime(2022, 1, 31, 10)

RETAIL_DATA = {
    "loyalty_cards": [
        ("11", "1", "Anna", "Lee", "anna@example.org", "+70000000001"),
        ("12", "1", "Anna", "Lee", "anna@example.org", "+70000000001"),
        ("21", "2", "Иван", "Белов", "ivan@example.org", "+70000000002"),
    ],
    "product_grid": [
        ("1", "Milk", "1", "Dairy"),
        ("2", "Cheese", "1", "Dairy"),
        ("3", "Loaf", "2", "Bread"),
    ],
    "store_prices": [
        (store, *prices)
        for store in "AB"
        for prices in (("1", "6", "10"), ("2", "10", "20"), ("3", "2", "5"))
    ],
    "receipts": [
        ("1", "11", "19", "01.01.2022 10:00:00", "A"),
        ("2", "11", "18.6", "11.01.2022 10:00:00", "A"),
        ("3", "12", "4", "21.01.2022 10:00:00", "B"),
        ("4", "21", "10", "15.01.2022 10:00:00", "B"),
    ],
    "receipt_lines": [
        ("1", "1", "1", "10", "9", "1"),
        ("1", "3", "2", "10", "10", "0"),
        ("2", "2", "1", "20", "18.6", "1.4"),
        ("3", "3", "1", "5", "4", "1"),
        ("4", "1", "1", "10", "10", "0"),
    ],
}
RETAIL_FILES = {"analysis_time.tsv": f"{ANALYSIS_TIME:%d.%m.%Y %H:%M:%S}\n"} | {
    f"{table}.tsv": "".join("\t".join(row) + "\n" for row in rows)
    for table, rows in RETAIL_DATA.items()
}

# Fields: peer, task, day in 2024, reviewer, review start, review end, review status, automated test status, XP.
_CHECKS = [
    ("ada", "C_basics", "05-13", "ben", "09:00", "09:30", "Success", "Success", 100),
    ("ben", "C_basics", "05-13", "ada", "10:00", "10:20", "Success", None, 90),
    ("cyd", "C_lists", "05-13", "ada", "11:00", "11:45", "Failure", None, None),
    ("ada", "C_lists", "05-14", "cyd", "14:00", "14:10", "Success", "Failure", None),
    ("ada", "C_lists", "05-14", "dov", "16:00", "16:40", "Success", "Success", 160),
    ("ada", "DO_shell", "05-14", "ben", "18:00", "18:25", "Success", None, 150),
    ("dov", "SQL", "06-03", "eli", "08:15", "08:30", "Success", "Success", 80),
    ("ben", "C_trees", "06-03", "ada", "12:00", None, None, None, None),
]
# Fields: peer, day in 2024, entry time, exit time.
_VISITS = [
    ("ada", "05-13", "08:30", "12:00"),
    ("ada", "05-13", "13:30", "17:00"),
    ("ben", "05-13", "09:45", "16:45"),
    ("cyd", "05-13", "09:45", "12:15"),
    ("ada", "05-14", "13:00", "19:00"),
    ("dov", "06-03", "08:00", "09:00"),
    ("eli", "06-03", "21:30", "23:00"),
]
_LINKS = {
    "points": [
        ("ben", "ada", 3),
        ("ada", "ben", 1),
        ("cyd", "dov", 2),
        ("eli", "ada", 4),
    ],
    "friend": [
        ("ada", "ben"),
        ("ben", "ada"),
        ("ada", "cyd"),
        ("cyd", "ada"),
        ("dov", "ada"),
    ],
    "recommend": [
        ("ben", "dov"),
        ("cyd", "dov"),
        ("dov", "eli"),
        ("ada", "ben"),
        ("ada", "eli"),
    ],
}


def parse_time_seconds(text):
    """Parse ``HH:MM`` into seconds since midnight."""
    hours, minutes = map(int, text.split(":"))
    return 3600 * hours + 60 * minutes


def parse_day(text):
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def _build_school_data():
    checks, log = [], []
    for check_id, (
        peer,
        task,
        day,
        reviewer,
        start,
        end,
        review_status,
        test_status,
        xp,
    ) in enumerate(_CHECKS, start=1):
        checks.append((check_id, peer, task, parse_day(day)))
        log.append((check_id, "p2p", reviewer, "Start", parse_time_seconds(start)))
        if review_status:
            log.append(
                (check_id, "p2p", reviewer, review_status, parse_time_seconds(end))
            )
        if test_status:
            log += [
                (check_id, "auto", None, "Start", parse_time_seconds(end) + 60),
                (check_id, "auto", None, test_status, parse_time_seconds(end) + 120),
            ]
        if xp:
            log.append((check_id, "xp", None, None, None, xp))
    tables_without_ids = {
        "check_log": log,
        "peer_links": [
            (kind, *link) for kind, links in _LINKS.items() for link in links
        ],
        "time_tracking": [
            (peer, parse_day(day), parse_time_seconds(time), state)
            for peer, day, *times in _VISITS
            for state, time in enumerate(times, start=1)
        ],
    }
    return {
        "peers": [
            ("ada", date(2001, 5, 14)),
            ("ben", date(1999, 5, 2)),
            ("cyd", date(2003, 10, 30)),
            ("dov", date(2000, 1, 19)),
            ("eli", date(2002, 6, 7)),
            ("fay", date(1998, 9, 25)),
        ],
        "study_tasks": [
            ("C_basics", None, 100),
            ("C_lists", "C_basics", 160),
            ("C_trees", "C_lists", 240),
            ("DO_shell", "C_basics", 120),
            ("SQL", None, 80),
        ],
        "task_checks": checks,
        **{
            name: [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
            for name, rows in tables_without_ids.items()
        },
    }


def _make_call(
    call_id, hour, stage, status, task="C_basics", checked="fay", checking="eli"
):
    return call_id, stage, checked, checking, task, status, datetime(2024, 6, 4, hour)


SCHOOL_DATA = _build_school_data()
MORNING_CALLS = [
    _make_call(2, 9, "p2p", "Start"),
    _make_call(1, 10, "p2p", "Start", task="C_trees", checked="ada", checking="ben"),
    _make_call(3, 10, "auto", "Start"),
    _make_call(4, 11, "p2p", "Success", task="unknown"),
]
EVENING_CALLS = [
    MORNING_CALLS[0],
    _make_call(6, 18, "p2p", "Success"),
    _make_call(5, 18, "auto", "Success"),
    _make_call(7, 19, "p2p", "Failure"),
]
