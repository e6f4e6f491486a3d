"""Generate small random tables with as many edge cases as the schemas allow.

Values are drawn from low-cardinality sets, so ties, duplicates and boundary values are common. The
first value of each set is a hot key that takes a third of the rows. All names, contact details and
corrupted values are synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "NULL",
    "Ёж",
    "😀",
    "ｚ",
]
BAD_AMOUNTS = [
    "12,5",
    "-3",
    ".5",
    "12.",
    "1e3",
    "NaN",
    " 7",
    "7\n",
    "",
    "1234567890123",
    "٣",
]
BAD_DATETIMES = [
    "31.02.2022 10:00:00",
    "2022-09-01 10:00:00",
    "1.09.2022 10:00:00",
    "01.09.2022 24:00:00",
    "",
]
EDGE_CASE_AMOUNTS = ["0", "0.00005", "0.00004", "000012.345650", "999999999999.99995"]

RECEIPT_DAYS = [
    *(
        "19.09.2022",
        "20.09.2022",
        "21.09.2022",
        "17.09.2022",
        "15.09.2022",
        "12.09.2022",
        "10.09.2022",
    ),
    *(
        "09.09.2022",
        "24.03.2022",
        "13.03.2022",
        "20.09.2021",
        "25.12.2019",
        "24.12.2019",
    ),
]
RECEIPT_TIMES = ["12:00:00", "0:00:00", "02:30:00", "11:52:48", "12:07:12", "23:59:59"]

TASKS = [
    ("C3_harbor_queue", "C2", 250),
    ("C2", None, 500),
    ("C4_maple_watch", "C3_harbor_queue", 300),
    ("DO1_tide_relay", "C3_harbor_queue", None),
    ("DO2, again ", "DO1_tide_relay", 0),
    ("cycle a", "cycle b", 100),
    ("cycle b", "cycle a", -5),
    ("", "missing", 100),
]
STATUSES = ["Start", "Success", "Success", "Success", "Failure"]
BAD_STATUSES = ["success", "Start ", "", None]
TIMES = [43_200, 0, 3600, 7200, 7201, 43_199, 75_599, 75_600, 86_399]


class RandomDataGenerator(Random):
    def pick(self, values, edge_cases=(None,), edge_case_rate=0.08):
        """Pick one of ``values``, skewed toward the first, or occasionally one of ``edge_cases``."""
        if edge_cases and self.random() < edge_case_rate:
            return self.choice(edge_cases)
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def amount(self, *values):
        return self.pick(
            values,
            [None, None, self.choice(BAD_AMOUNTS), self.choice(EDGE_CASE_AMOUNTS)],
        )

    def ids(self, count):
        """Generate unique, non-contiguous IDs on both sides of the signed 32-bit limit."""
        return self.sample(range(2**31 - 2 * count, 2**31 + 2 * count), count)

    def resent(self, rows):
        """Return the rows in random order, with some exact duplicates added."""
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def tables(seed=1):
    """Generate the rows of all fourteen tables."""
    return _generate_retail_data(RandomDataGenerator(seed)) | _generate_school_data(
        RandomDataGenerator(seed)
    )


def _generate_retail_data(rng):
    customers = ["2", "10", "", *map(str, range(11, 40))]
    cards = [str(i) for i in range(50)]
    skus = [str(i) for i in range(5, 19)]
    stores = ["2", "10", "1", ""]
    receipt_ids = [str(i) for i in range(350)]

    def make_timestamp(card):
        days = RECEIPT_DAYS if int(card) % 2 == 0 else RECEIPT_DAYS[:8]
        return rng.pick(
            [f"{rng.choice(days)} {rng.choice(RECEIPT_TIMES)}"], [None, *BAD_DATETIMES]
        )

    def make_receipt(receipt_id, card):
        total = rng.amount("100", "200", "100.01", "100.005")
        store = rng.pick(stores, [None, "9"])
        return (
            receipt_id,
            rng.pick([card], [None, "lost"]),
            total,
            make_timestamp(card),
            store,
        )

    def make_line():
        amounts = [
            rng.amount("1", "2", "0.333"),
            rng.amount("100", "200"),
            rng.amount("100", "90", "55.5"),
        ]
        discount = rng.amount(
            "0", "0", "0", "0", "0", "0", "0", "0", "0", "2.5", "5", "55"
        )
        return (
            rng.pick(receipt_ids, [None, "lost"]),
            rng.pick(skus, [None, "lost"]),
            *amounts,
            discount,
        )

    def make_holder():
        name = rng.pick(["Anna", "иван"], EDGE_CASE_TEXTS, 0.4)
        email = rng.pick(["a@example.org"], ["a+b@c.org", None])
        return (
            name,
            name,
            email,
            rng.pick(["+70000000001"], ["80000000001", "+70000000001\n"]),
        )

    def make_product(sku):
        name = rng.pick(["Milk", "12-3"], EDGE_CASE_TEXTS, 0.5)
        group_name = rng.pick(["Dairy", "bread"], [None, ""])
        return sku, name, rng.pick(["2", "10", "07", "7", "G7"]), group_name

    def add_record_ids(records):
        return [(record_id, *record) for record_id, record in enumerate(records)]

    def make_price():
        prices = rng.amount("10", "20", "60"), rng.amount("100", "110", "20", "61")
        return rng.pick(stores), rng.pick(skus, [None, "lost"]), *prices

    return {
        "loyalty_cards": [
            (card, rng.choice([*customers, None]), *make_holder()) for card in cards
        ],
        "receipts": rng.resent(
            [
                make_receipt(receipt_id, rng.pick(cards, ()))
                for receipt_id in receipt_ids
            ]
        ),
        "receipt_lines": rng.resent([*(make_line() for _ in range(1800)), ()]),
        "product_grid": [make_product(sku) for sku in skus],
        "store_prices": rng.resent([*(make_price() for _ in range(220)), ()]),
        "card_holders": add_record_ids(
            rng.resent(
                [*((rng.choice(customers), *make_holder()) for _ in range(45)), ()]
            )
        ),
        "sku_groups": add_record_ids(
            rng.resent(
                [("2", "Dairy"), ("2", "12-3"), ("G7", "two\nlines"), ("07", None), ()]
            )
        ),
    }


def _generate_school_data(rng):
    peers = ["mentor", "Mentor", *EDGE_CASE_TEXTS, *(f"p{i}" for i in range(8))]
    titles = [title for title, _, _ in TASKS]
    days = [
        date(2022, 9, 30),
        date(2022, 10, 1),
        date(2021, 3, 29),
        date(2021, 3, 28),
        date(2020, 2, 29),
    ]
    check_ids = rng.ids(300)

    def pick_peer():
        return rng.pick(peers, ["guest"], 0.03)

    def pick_time():
        return rng.pick(TIMES, [None, None, -60, 90_000])

    def make_log_row(log_id):
        stage = rng.pick(["p2p", "p2p", "auto", "xp"], ["P2P"], 0.02)
        amount = rng.pick([250, 0, 300, 500], [None, -1, 2**31 - 1], 0.2)
        checking_peer = rng.pick([pick_peer()])
        status = rng.pick(STATUSES, BAD_STATUSES)
        return (
            log_id,
            rng.pick(check_ids, [None, -1]),
            stage,
            checking_peer,
            status,
            pick_time(),
            amount,
        )

    def make_link(link_id):
        kind = rng.pick(["points", "friend", "recommend"], ["other"], 0.02)
        return (
            link_id,
            kind,
            pick_peer(),
            pick_peer(),
            rng.pick([1, 0, 2, -3], [None, 10**15], 0.2),
        )

    def make_call(call_id):
        stage = rng.pick(["p2p", "auto"], ["xp"], 0.02)
        status = rng.pick(STATUSES, BAD_STATUSES)
        peer_names = [rng.pick(peers[:6], [None, "guest"], 0.04) for _ in range(2)]
        called_at = datetime(2022, 10, 1, 23, 59, 50) + timedelta(
            milliseconds=700 * rng.randrange(40)
        )
        return (
            call_id,
            stage,
            *peer_names,
            rng.pick(titles, [None, "lost"], 0.04),
            status,
            rng.pick([called_at]),
        )

    return {
        "peers": [
            (name, rng.choice(days).replace(year=2000)) for name in [*peers, "idle"]
        ],
        "study_tasks": TASKS,
        "task_checks": [
            (check_id, pick_peer(), rng.pick(titles, ["DO9"]), rng.pick(days, ()))
            for check_id in check_ids
        ],
        "check_log": [make_log_row(log_id) for log_id in rng.ids(1900)],
        "peer_links": [make_link(link_id) for link_id in rng.ids(260)],
        "time_tracking": [
            (
                swipe_id,
                pick_peer(),
                rng.pick(days, ()),
                pick_time(),
                rng.pick([1, 2, 2], [0, 3]),
            )
            for swipe_id in rng.ids(700)
        ],
        "review_calls": rng.resent([make_call(call_id) for call_id in rng.ids(400)]),
    }
