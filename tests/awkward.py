"""A small shop dataset dominated by edge cases. All names, emails and malformed strings are synthetic."""

from datetime import datetime, timedelta
from random import Random

NAN, INFINITY = float("nan"), float("inf")
MAX_ID = 2**63 - 1

NAMES = [
    *(
        "Ana Ito",
        " ana ito\u00a0",
        "ANA ITO",
        "Ana  Ito",
        "Zoë Müller",
        "李雷",
        "😀",
        "",
        " ",
        "NULL",
        "NA",
    ),
    *(
        'Say "hi", Bo',
        "back\\slash\\",
        "two\nlines",
        "old\r\nbreak",
        "lone\rreturn",
        "#hash",
        '"',
        "a|b",
    ),
]
EMAILS = [
    *(f"user{number}@example.com" for number in range(25)),
    *(
        "\tUSER1@example.com\u00a0",
        "user2@example.com\n",
        "ab.co",
        "a@",
        "a@b",
        "a b@c.d",
        "a\u2003b@c.d",
        "",
        None,
    ),
]
PRODUCT_NAMES = [
    *(
        "uSB-c hub",
        "  4k MONITOR\t",
        "traveller's mug",
        "CAFÉ\u00a0",
        "Desk Lamp",
        "desk  lamp",
        "",
        " ",
    ),
    *('12" vinyl, used', "tea\npot", "чайник", "Desk Lamp"),
]
CATEGORIES = [
    "Garden",
    "Garden",
    "Gadgets",
    "garden",
    "Garden ",
    "",
    "NULL",
    "Übrige",
    None,
]
REGIONS = ["METRO", "METRO", "COAST", "metro", "", None]
STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED", None]

QUANTITIES = [
    1.0,
    1.0,
    2.0,
    3.0,
    8.0,
    0.125,
    2.675,
    0.004,
    12345.0,
    -1.0,
    0.0,
    -0.0,
    None,
    NAN,
    INFINITY,
    -INFINITY,
]
PRICES = [
    10.0,
    10.0,
    999.99,
    20000.0,
    0.01,
    0.375,
    1.005,
    0.0,
    -0.0,
    -4.5,
    123456789.12,
    None,
    NAN,
    INFINITY,
]
DISCOUNTS = [0.0, 0.0, 0.0, 10.0, 50.0, 33.335, 100.0, -5.0, 750.0, None, NAN]

NUMBER_TEXTS = [
    *(
        "1",
        "2",
        "3",
        "5",
        "2.00",
        "+2",
        "1e1",
        ".5",
        "5.",
        " 4\u00a0",
        "-3",
        "0",
        "-0",
        "100",
        "100.01",
        "150",
    ),
    *(
        "12.5%",
        "%1%2",
        "7 %",
        "3f",
        "5d",
        "nan",
        "Infinity",
        "1e999",
        "1,5",
        "0x10",
        "٣",
        "1 2",
        ".",
        "",
        None,
    ),
]
DATE_TEXTS = [
    *(
        "2024-03-10 02:30:00",
        "2025-12-31 23:59:59",
        " 2025-01-31 08:00:00\t",
        "2026-08-09 00:00:00",
    ),
    *(
        "2026-08-09 00:00:01",
        "31-12-2024",
        "1-2-2024",
        "10-8-2026",
        "2024-02-29",
        "2026/09/05",
        "jAN 5 2024",
    ),
    *(
        "2023-02-29",
        "31-4-2024",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "Foo 5 2024",
        "today",
        "",
        None,
    ),
]
CUSTOMER_TEXTS = [
    *map(str, range(1, 25)),
    *(
        " 3\u00a0",
        "+4",
        "-2",
        "007",
        "3.0",
        "guest",
        "NULL",
        " NULL",
        "null",
        " ",
        "",
        "9" * 20,
        None,
    ),
]
ORDER_FILE_LINES = [
    "\ufefforder_id,customer_id,order_date,status,region_code",
    *(
        "1,7,2024-01-01 00:00:00,PLACED,METRO",
        "1,7,2024-01-01 00:00:00,PLACED,METRO",
        "2,,NULL,,\r",
        "",
        "\r",
    ),
    *(
        '"3"," 7","Jan 5, 2024","say ""hi""","NULL"',
        '004,"",""""," NULL",null',
        f"{MAX_ID},1,2,3,4",
    ),
    *(
        f"{MAX_ID + 1},1,2,3,4",
        "-5,1,2,3,4",
        " 5,1,2,3,4",
        ",1,2,3,4",
        "5,1,2,3",
        "5,1,2,3,4,",
        '5,a"b,2,3,4',
    ),
    *(
        '5,"open,2,3,4',
        '5,"a"b,2,3,4',
        '5,1,2,3,"4"\r\r',
        "6,1,2,3,4\r\r",
        f'7,"{"x" * 50_000}",2,3,\\',
        " ",
    ),
    "order_id,customer_id,order_date,status,region_code",
]


def generate_edge_case_shop(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table. Keys are skewed: about a third reference customer 1, product 1 or order 1."""
    random = Random(seed)
    choice = random.choice
    customer_ids, product_ids, order_ids = (
        [*range(-2, count), MAX_ID] for count in (70, 30, 250)
    )

    def sample_foreign_key(ids: list[int]) -> int:
        return 1 if random.random() < 1 / 3 else choice([*ids, 9001, 9002])

    def sample_timestamp() -> datetime | None:
        typical = datetime(2024, 1, 1) + timedelta(
            days=7 * random.randrange(140), seconds=choice([0, 0.5, 86399])
        )
        return choice(
            [
                *[typical] * 12,
                datetime(2026, 8, 9),
                datetime(2025, 8, 9),
                datetime(2024, 3, 10, 2, 30),
                None,
            ]
        )

    def generate_raw_rows(ids: list[int], *value_pools: list) -> list[tuple]:
        rows = [
            (key, *map(choice, value_pools))
            for key in [*ids[::2], *range(500, 500 + len(ids)), *ids[:9]]
        ]
        return [*rows, *rows[::5], *rows[:2]]

    def generate_status_event() -> tuple:
        changed_at = datetime(2026, 3, 5) + timedelta(
            hours=choice([0, 24, 72, 73, 74.5, 200]), seconds=choice([0, 0, 1])
        )
        received_at = changed_at + timedelta(hours=choice([-1, 0, 24, 24.01, 60]))
        status = choice([*STATUSES, "PLACED", "PLACED", "placed"])
        return (
            choice([*[sample_foreign_key(order_ids[:90])] * 20, None]),
            status,
            choice([*[changed_at] * 20, None]),
            received_at,
        )

    customer_types = ["REGULAR", "PREMIUM", "VIP", None]
    dates = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 2),
        datetime(1500, 3, 1),
        None,
    ]
    status_events = [generate_status_event() for _ in range(400)]
    tables = {
        "dw_customers": [
            (key, choice(NAMES), choice(EMAILS), choice(dates), choice(customer_types))
            for key in customer_ids
        ],
        "dw_products": [
            (
                key,
                choice(PRODUCT_NAMES),
                choice(CATEGORIES),
                choice(CATEGORIES),
                choice(PRICES),
            )
            for key in product_ids
        ],
        "dw_orders": [
            (
                key,
                choice([*[sample_foreign_key(customer_ids)] * 9, None]),
                sample_timestamp(),
                choice(STATUSES),
                choice(REGIONS),
            )
            for key in order_ids
        ],
        "dw_order_items": [
            (
                key,
                sample_foreign_key([*order_ids, 501, 502]),
                sample_foreign_key(product_ids),
                choice(QUANTITIES),
                choice(PRICES),
                choice(DISCOUNTS),
            )
            for key in range(-400, 1400)
        ],
        "raw_customers": generate_raw_rows(
            customer_ids,
            [*NAMES, None],
            EMAILS,
            DATE_TEXTS,
            [*customer_types * 3, "vip", "VIP ", ""],
        ),
        "raw_products": generate_raw_rows(
            product_ids, [*PRODUCT_NAMES, None], CATEGORIES, CATEGORIES, PRICES
        ),
        "raw_orders": generate_raw_rows(
            order_ids,
            CUSTOMER_TEXTS,
            DATE_TEXTS,
            [*STATUSES * 3, "placed", "LOST"],
            REGIONS,
        ),
        "raw_order_items": generate_raw_rows(
            list(range(600)),
            [*order_ids, *range(500, 700), None],
            [*product_ids, None],
            NUMBER_TEXTS,
            PRICES,
            NUMBER_TEXTS,
        ),
        "order_status_feed": [*status_events, *status_events[::7]],
        "order_csv_lines": [
            (file_name, *line)
            for file_name in ("a.csv", "b.csv")
            for line in enumerate(ORDER_FILE_LINES, 1)
        ],
    }
    tables["raw_products"] += tables["dw_products"][11:20:2]
    return tables
